"""Load-time checks of built tables against their declared shape.

Catalog tables in Spark do not enforce NOT NULL or key constraints, so each
rule is run as a distributed query that returns its violations.  Every check
works in one pass or one grouping:

* NULLs and over-long text are counted for all columns of a table in a single
  aggregation (one row per table reaches the driver).
* Keys are grouped once; a key's row count decides whether it repeats, so a
  hot key is never joined back onto its rows.
* Foreign keys are grouped to one row per key value before the anti-join, so
  a value carried by a third of the fact costs one row in the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.specs import TableSpec

_EXACT_FROM = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)


def key_text(c: Column) -> Column:
    """A key as text: decimal digits for integers, ``YYYY-MM-DD`` for dates."""
    return c.cast("string")


def _visible_length(c: Column) -> Column:
    """Length in Unicode code points after removing trailing spaces."""
    return F.char_length(F.rtrim(c))


def _any(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Binds ``df`` to a target table by position and converts each column to
    the target's type.

    The number of columns must match.  Conversions must be exact: a text that
    is not a valid value of the target type, a fractional number bound for an
    integer column, or a value out of range raises an error when the frame is
    evaluated; nothing is silently truncated or turned into NULL.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name}: built frame has {len(df.columns)} columns, "
            f"target has {len(spec.columns)}")
    out = []
    for field, target in zip(df.schema.fields, spec.columns):
        src = F.col(f"`{field.name}`")
        want = target.spark_type
        converted = src.try_cast(want)
        lossy = converted.isNull() & src.isNotNull()
        if isinstance(field.dataType, _EXACT_FROM):
            # A round trip back to the source type must give the value back.
            lossy = lossy | (converted.cast(field.dataType) != src)
        elif target.sql_type.upper() == "DATE":
            # Text must be a full YYYY-MM-DD date, and a timestamp must be midnight.
            lossy = lossy | (converted.cast(field.dataType) != src)
        msg = (f"{spec.name}.{target.name}: value of column {field.name!r} "
               f"cannot be converted exactly to {target.sql_type}")
        out.append(F.when(lossy, F.raise_error(F.lit(msg))).otherwise(converted)
                   .cast(want).alias(target.name))
    return df.select(*out)


def _by_position(df: DataFrame, spec: TableSpec) -> list[tuple[str, "object"]]:
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: {len(df.columns)} columns, spec has {len(spec.columns)}")
    return list(zip(df.columns, spec.columns))


def required_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Names in ``df`` of the columns ``spec`` declares NOT NULL (bound by position)."""
    return [name for name, col in _by_position(df, spec) if not col.nullable]


def length_limits(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Names in ``df`` of the columns with a length limit, and the limit."""
    return {name: col.max_length for name, col in _by_position(df, spec)
            if col.max_length is not None}


def key_column(df: DataFrame, spec: TableSpec) -> str | None:
    """Name in ``df`` of the spec's primary key column, bound by position."""
    if spec.primary_key is None:
        return None
    return df.columns[spec.column_names.index(spec.primary_key)]


def check_not_null(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL counts of required columns: (table_name, column_name, null_rows) for
    each column holding at least one NULL.  ``tables`` maps a table name to the
    frame and its required columns."""
    parts = []
    for name, (df, cols) in tables.items():
        if not cols:
            continue
        stats = [F.struct(F.lit(c).alias("column_name"),
                          F.count_if(F.col(f"`{c}`").isNull()).alias("null_rows")) for c in cols]
        parts.append(df.agg(F.array(*stats).alias("s"))
                     .select(F.lit(name).alias("table_name"), F.inline("s")))
    return _union(parts, "table_name string, column_name string, null_rows bigint").where(
        F.col("null_rows") > 0)


def check_length(tables: Mapping[str, tuple[DataFrame, Mapping[str, int]]]) -> DataFrame:
    """Over-long text: (table_name, column_name, over_rows, max_length) for each
    column with a value longer than its limit.  Length counts code points after
    removing trailing spaces; NULL is never over length."""
    parts = []
    for name, (df, limits) in tables.items():
        if not limits:
            continue
        stats = []
        for c, n in limits.items():
            ln = _visible_length(F.col(f"`{c}`"))
            stats.append(F.struct(F.lit(c).alias("column_name"),
                                  F.count_if(ln > n).alias("over_rows"),
                                  F.max(F.when(ln > n, ln)).cast("int").alias("max_length")))
        parts.append(df.agg(F.array(*stats).alias("s"))
                     .select(F.lit(name).alias("table_name"), F.inline("s")))
    return _union(parts, "table_name string, column_name string, over_rows bigint, max_length int"
                  ).where(F.col("over_rows") > 0)


def _key_counts(df: DataFrame, key: str, stored: DataFrame | None) -> DataFrame:
    per_key = df.groupBy(F.col(f"`{key}`").alias("__key")).agg(F.count(F.lit(1)).alias("rows"))
    if stored is None:
        return per_key.withColumn("__stored", F.lit(False))
    keys = stored.select(F.col(f"`{key}`").alias("__skey")).distinct()
    return (per_key.join(keys, per_key["__key"] == keys["__skey"], "left")
            .withColumn("__stored", F.col("__skey").isNotNull()).drop("__skey"))


def check_primary_key(tables: Mapping[str, tuple[DataFrame, str]],
                      stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Key violations: (table_name, key_value, rows) for each key value that is
    NULL, carried by more than one built row, or already in the stored target
    (``stored`` maps a table name to its current contents)."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = _key_counts(df, key, (stored or {}).get(name))
        bad = per_key.where(F.col("__key").isNull() | (F.col("rows") > 1) | F.col("__stored"))
        parts.append(bad.select(F.lit(name).alias("table_name"),
                                key_text(F.col("__key")).alias("key_value"), "rows"))
    return _union(parts, "table_name string, key_value string, rows bigint")


def check_foreign_keys(fact: DataFrame,
                       references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphan keys: (column_name, key_value, fact_rows) for each non-NULL fact key
    value with no equal key in its dimension.  ``references`` maps a fact column
    to the dimension frame and its key column.

    All key columns are checked in one pass: the fact is unpivoted to
    (column_name, key_value) pairs and grouped once (partially on each
    partition, so a hot key costs one row per partition), then anti-joined
    with the union of the dimension keys.
    """
    if not references:
        return _union([], "column_name string, key_value string, fact_rows bigint")
    pairs = fact.select(F.inline(F.array(*[
        F.struct(F.lit(col).alias("column_name"), key_text(F.col(col)).alias("key_value"))
        for col in references])))
    counts = (pairs.where(F.col("key_value").isNotNull())
              .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("fact_rows")))
    keys = _union([dim.select(F.lit(col).alias("column_name"),
                              key_text(F.col(dim_key)).alias("key_value"))
                   for col, (dim, dim_key) in references.items()],
                  "column_name string, key_value string")
    return counts.join(keys, ["column_name", "key_value"], "left_anti")


def row_failure(df: DataFrame, spec: TableSpec) -> Column:
    """True for a row with a NULL in a required column or text over its limit."""
    conds = [F.col(f"`{c}`").isNull() for c in required_columns(df, spec)]
    conds += [_visible_length(F.col(f"`{c}`")) > n for c, n in length_limits(df, spec).items()]
    return _any(conds)


def table_check_summary(df: DataFrame, spec: TableSpec, stored: DataFrame | None = None,
                        orphans: Mapping[str, DataFrame] | None = None,
                        enforce_references: bool = True) -> DataFrame:
    """One row for a built table: rows_built, bad_rows, clash_rows, orphan_rows.

    A row is bad when a required column is NULL, text is over its limit, its
    key is NULL or repeated or (with ``stored``) already stored, or (with
    ``enforce_references``) one of its keys has no dimension row.
    ``clash_rows`` counts rows whose key is already stored; ``orphan_rows``
    counts rows carrying an orphan key, enforced or not.

    ``orphans`` maps a column to its orphan keys (``key_value``) as
    ``check_foreign_keys`` finds them.  Columns without any are left out, so
    rows are joined only where there is something to count.
    """
    fail = row_failure(df, spec)
    key = key_column(df, spec)
    orphan = F.lit(False)
    work = df
    if orphans:
        flags = []
        for i, (col, keys) in enumerate(orphans.items()):
            flag = f"__orphan_{i}"
            work = work.join(keys.select(F.col("key_value").alias(flag)),
                             key_text(F.col(col)) == F.col(flag), "left")
            flags.append(F.col(flag).isNotNull())
        orphan = _any(flags)
    if enforce_references:
        fail = fail | orphan
    if key is None:
        return work.agg(
            F.count(F.lit(1)).alias("rows_built"),
            F.count_if(fail).alias("bad_rows"),
            F.lit(0).cast("bigint").alias("clash_rows"),
            F.count_if(orphan).alias("orphan_rows"))
    flagged = work.select(F.col(f"`{key}`").alias(key), fail.alias("__fail"),
                          orphan.alias("__orphan"))
    per_key = flagged.groupBy(F.col(f"`{key}`").alias("__key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("__fail")).alias("f"),
        F.count_if(F.col("__orphan")).alias("o"))
    if stored is not None:
        keys = stored.select(F.col(f"`{key}`").alias("__skey")).distinct()
        per_key = (per_key.join(keys, per_key["__key"] == keys["__skey"], "left")
                   .withColumn("__stored", F.col("__skey").isNotNull()))
    else:
        per_key = per_key.withColumn("__stored", F.lit(False))
    whole_key_bad = F.col("__key").isNull() | (F.col("n") > 1) | F.col("__stored")
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows_built"),
        F.sum(F.when(whole_key_bad, F.col("n")).otherwise(F.col("f"))).cast("bigint")
        .alias("bad_rows"),
        F.sum(F.when(F.col("__stored"), F.col("n")).otherwise(0)).cast("bigint")
        .alias("clash_rows"),
        F.sum("o").cast("bigint").alias("orphan_rows"),
    ).na.fill(0)


def validate_tables(tables: Mapping[str, tuple[DataFrame, TableSpec]],
                    references: Mapping[str, Mapping[str, tuple[DataFrame, str]]] | None = None
                    ) -> DataFrame:
    """All checks in one violation report:
    (table_name, check_name, column_name, violating_rows) with check_name one of
    'not_null', 'length', 'primary_key' and 'foreign_key'.  ``references`` maps
    a table name to its foreign keys as for ``check_foreign_keys``."""
    nn = check_not_null({n: (df, required_columns(df, s)) for n, (df, s) in tables.items()})
    ln = check_length({n: (df, length_limits(df, s)) for n, (df, s) in tables.items()})
    keyed = {n: (df, key_column(df, s)) for n, (df, s) in tables.items() if s.primary_key}
    pk = check_primary_key(keyed)
    key_of = F.create_map(*[x for n, (_, k) in keyed.items() for x in (F.lit(n), F.lit(k))]) \
        if keyed else None
    parts = [
        nn.select("table_name", F.lit("not_null").alias("check_name"), "column_name",
                  F.col("null_rows").alias("violating_rows")),
        ln.select("table_name", F.lit("length").alias("check_name"), "column_name",
                  F.col("over_rows").alias("violating_rows")),
    ]
    if key_of is not None:
        parts.append(pk.groupBy("table_name").agg(F.sum("rows").alias("violating_rows"))
                     .select("table_name", F.lit("primary_key").alias("check_name"),
                             key_of[F.col("table_name")].alias("column_name"),
                             "violating_rows"))
    for name, refs in (references or {}).items():
        fk = check_foreign_keys(tables[name][0], refs)
        parts.append(fk.groupBy("column_name").agg(F.sum("fact_rows").alias("violating_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit("foreign_key").alias("check_name"), "column_name",
                             "violating_rows"))
    return _union(parts, "table_name string, check_name string, column_name string, "
                         "violating_rows bigint")


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        from pyspark.sql import SparkSession
        return SparkSession.active().createDataFrame([], schema)
    cols = [f.split()[0] for f in schema.split(",")]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
