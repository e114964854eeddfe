"""Deduplication, grain counts and ranked selections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULL counts as equal to NULL.

    Deduplication is by whole row on purpose: two versions of one id that
    differ in any column both stay, and a key check reports the clash.
    """
    return df.distinct()


def count_by_grain(df: DataFrame, keys: Sequence[str], value: str,
                   out: str = "count") -> DataFrame:
    """Counts non-NULL ``value`` per group of ``keys``, dropping groups with a NULL key.

    Spark aggregates partially on each partition before the shuffle, so a hot
    group costs one row per partition on the wire, not one per input row.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(not_null).groupBy(*keys).agg(F.count(value).alias(out))


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value: str, k: int,
                    rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Rows whose value ranks in the top ``k`` of their group, ties kept.

    A row's rank is 1 + the number of rows of its group with a strictly
    greater value, so every row tied at the cut stays and a group may return
    more than ``k`` rows.  Rows with a NULL value are not ranked.

    No group is ever sorted whole in one task.  Rows are first reduced to the
    distinct values of each group with their multiplicities.  Those values are
    spread over ``buckets`` by a hash of the value; within a (group, bucket)
    only values ranked at most ``k`` there can rank at most ``k`` overall, so
    each bucket keeps at most ``k`` values.  A second window over those
    candidates (at most ``k * buckets`` per group) gives the exact rank, which
    is joined back to the rows.  An empty ``group_cols`` ranks the whole table.
    """
    g = list(group_cols)
    base = df.where(F.col(value).isNotNull())
    values = base.groupBy(*g, value).agg(F.count(F.lit(1)).alias("__n"))
    values = values.withColumn("__b", F.pmod(F.xxhash64(value), F.lit(buckets)))
    w_bucket = (Window.partitionBy(*g, "__b").orderBy(F.col(value).desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    candidates = (values
                  .withColumn("__above", F.coalesce(F.sum("__n").over(w_bucket), F.lit(0)))
                  .where(F.col("__above") < k)
                  .drop("__b", "__above"))
    w_group = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    if g:
        w_group = (Window.partitionBy(*g).orderBy(F.col(value).desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (candidates
              .withColumn(rank_col,
                          (F.coalesce(F.sum("__n").over(w_group), F.lit(0)) + 1).cast("int"))
              .where(F.col(rank_col) <= k)
              .drop("__n"))
    r = ranked.select(*[F.col(c).alias(f"__r_{c}") for c in g + [value]], rank_col)
    cond = [base[c].eqNullSafe(r[f"__r_{c}"]) for c in g] + [base[value] == r[f"__r_{value}"]]
    return base.join(r, reduce(lambda a, b: a & b, cond), "inner").drop(
        *[f"__r_{c}" for c in g + [value]])
