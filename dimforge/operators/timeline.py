"""Running values along each key's time line, without sorting a key in one task.

A key such as a popular copy or a shared account can hold a large part of all rows.
Its time line is therefore cut into calendar months.  Each month is sorted on its
own; what the earlier months pass on is one row each, added up separately.

Rows are expected to be distinct by key and time, which callers get by grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _monthly(rows: DataFrame, at: str) -> DataFrame:
    return rows.withColumn("__month", F.trunc(F.to_date(at), "month"))


def _passed_on(rows: DataFrame, keys: Sequence[str], of_month: Column, of_others: Column) -> DataFrame:
    """What each month of a key gets from its others: ``__passed``."""
    months = rows.groupBy(*keys, "__month").agg(of_month.alias("__own"))
    return months.withColumn("__passed", of_others).drop("__own")


def _kept(value: str) -> Column:
    """The value in a struct, which tells a null value from a missing row."""
    return F.struct(F.col(value).alias("value"))


def running_sum(rows: DataFrame, keys: Sequence[str], at: str, value: str, out: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same keys up to and including each row; nulls count 0."""
    rows, keys = _monthly(rows, at), list(keys)
    earlier = Window.partitionBy(*keys).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    passed = _passed_on(rows, keys, F.sum(value), F.sum("__own").over(earlier))
    within = Window.partitionBy(*keys, "__month").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out, F.sum(value).over(within)).join(passed, [*keys, "__month"]).withColumn(
        out, F.coalesce(out, F.lit(0)) + F.coalesce("__passed", F.lit(0))).drop("__month", "__passed")


def with_next(rows: DataFrame, keys: Sequence[str], at: str, value: str, out: str) -> DataFrame:
    """Adds ``value`` of the next row of the same keys; null for the last one."""
    rows, keys = _monthly(rows, at), list(keys)
    passed = _passed_on(rows, keys, F.min_by(_kept(value), at), F.lead("__own").over(
        Window.partitionBy(*keys).orderBy("__month")))
    return _with_neighbour(rows, keys, passed, F.lead(_kept(value)), at, out)


def with_previous(rows: DataFrame, keys: Sequence[str], at: str, value: str, out: str) -> DataFrame:
    """Adds ``value`` of the previous row of the same keys; null for the first one."""
    rows, keys = _monthly(rows, at), list(keys)
    passed = _passed_on(rows, keys, F.max_by(_kept(value), at), F.lag("__own").over(
        Window.partitionBy(*keys).orderBy("__month")))
    return _with_neighbour(rows, keys, passed, F.lag(_kept(value)), at, out)


def _with_neighbour(rows: DataFrame, keys: list[str], passed: DataFrame, neighbour: Column, at: str,
                    out: str) -> DataFrame:
    near = neighbour.over(Window.partitionBy(*keys, "__month").orderBy(at))
    return rows.withColumn("__near", near).join(passed, [*keys, "__month"]).withColumn(
        out, F.coalesce("__near", "__passed").getField("value")).drop("__month", "__near", "__passed")


def last_known(rows: DataFrame, keys: Sequence[str], at: str, value: str, out: str) -> DataFrame:
    """Adds the latest non-null ``value`` of the same keys, at the row's own time or before.

    Rows may share key and time here: values count for all rows of their time.
    Rows with a null key keep a null.
    """
    rows, keys = _monthly(rows, at), list(keys)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at)))
    earlier = Window.partitionBy(*keys).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    passed = _passed_on(rows, keys, latest, F.last("__own", ignorenulls=True).over(earlier))
    within = Window.partitionBy(*keys, "__month").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("__near", F.last(value, ignorenulls=True).over(within)).join(
        passed, [*keys, "__month"], "left").withColumn(
        out, F.coalesce("__near", "__passed")).drop("__month", "__near", "__passed")
