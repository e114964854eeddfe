"""Equi-joins used to flatten lookups and resolve dimension keys.

All joins are inner.  By default keys compare with SQL equality, so a NULL key
matches nothing; ``null_safe=True`` makes NULL match NULL (``<=>``), which is
how in-memory frame merges behave.  Spark plans ``<=>`` keys as ordinary
equi-join keys, so both forms stay hash or sort-merge joins.

No join here forces a broadcast.  With adaptive execution on, Spark measures
each shuffled side and switches to a broadcast join only when it is small;
``bounded_broadcast`` is for callers that can afford a row count to prove a
bound themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_equals(left: Column, right: Column, null_safe: bool = False) -> Column:
    """``left = right``, or ``left <=> right`` when NULLs should match."""
    return left.eqNullSafe(right) if null_safe else left == right


def join_shared_key(left: DataFrame, right: DataFrame, key: str,
                    null_safe: bool = False) -> DataFrame:
    """Inner join on a column both sides share; the key appears once in the output."""
    if not null_safe:
        return left.join(right, on=key, how="inner")
    tmp = f"__{key}_right"
    r = right.withColumnRenamed(key, tmp)
    return left.join(r, key_equals(left[key], r[tmp], True), "inner").drop(tmp)


def join_mapped_key(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                    null_safe: bool = False) -> DataFrame:
    """Inner join of ``left.left_on`` to ``right.right_on``; both columns are kept."""
    if left_on == right_on:
        raise ValueError("the key has the same name on both sides; use join_shared_key")
    return left.join(right, key_equals(left[left_on], right[right_on], null_safe), "inner")


def attribute_lookup(left: DataFrame, dimension: DataFrame, attribute: str, key: str,
                     null_safe: bool = False) -> DataFrame:
    """Finds dimension keys through a shared, possibly non-unique attribute.

    Every left row is paired with every dimension row carrying an equal
    attribute value, so one left row may gain several keys (and is lost when it
    finds none).  Only the attribute and the key of the dimension take part.
    """
    return join_shared_key(left, dimension.select(attribute, key), attribute, null_safe)


@dataclass(frozen=True)
class Lookup:
    """One step of a lookup chain: join ``table`` where ``left_on`` equals
    ``right_on`` and bring along ``keep`` (a list, or a mapping to new names)."""

    table: DataFrame
    left_on: str
    right_on: str
    keep: Sequence[str] | Mapping[str, str] = field(default_factory=tuple)
    null_safe: bool = False

    def renames(self) -> dict[str, str]:
        if isinstance(self.keep, Mapping):
            return dict(self.keep)
        return {c: c for c in self.keep}


def flatten(base: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Collapses a chain of lookups (a snowflake branch) into one wide table.

    Each step joins only the key and the kept columns of its table, so names
    the tables happen to share never collide.  Rows unmatched at any step are
    dropped, as in every inner join.
    """
    out = base
    for step in lookups:
        renames = step.renames()
        right_key = f"__lookup_{step.right_on}"
        right = step.table.select(
            F.col(step.right_on).alias(right_key),
            *[F.col(src).alias(dst) for src, dst in renames.items()],
        )
        clash = set(renames.values()) & set(out.columns)
        if clash:
            raise ValueError(f"lookup would overwrite columns {sorted(clash)}")
        out = out.join(right, key_equals(out[step.left_on], right[right_key], step.null_safe),
                       "inner").drop(right_key)
    return out


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``), so use it on a
    table that is cheap to count, such as a stored or checkpointed one.
    Beyond the bound the frame is returned unchanged and joins shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
