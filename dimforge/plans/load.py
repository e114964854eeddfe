"""Checked, ordered loads of built tables into catalog tables.

A load runs in three phases:

1. **Stage.** Each built table is bound to its target (``conform``) and
   written once as Parquet under the shared checkpoint folder, so the checks
   and the write see the same rows and the lineage back to the sources is cut
   (a lost executor re-reads the staged copy instead of rebuilding the fact).
   The staging folder is removed when the run ends.
2. **Check.** Every table is checked before anything is written: NULLs,
   over-long text, NULL or repeated keys, keys already stored in the target
   (append mode) and, when enforced, fact keys missing from their dimension.
   Each check summary is a single-row aggregate.
3. **Write.** Passing tables are written whole, dimensions before the fact;
   a failing table is not written at all and does not stop the others.  In
   append mode a key that is already stored stops the whole run before any
   write, so a rerun cannot append the keyless fact a second time.

With a ``run_id``, every write is recorded in a log table in the target
namespace (``started`` with the row count before, then ``committed``).  A
restarted run with the same id skips committed tables and settles a
``started`` one from the target's row count: finished, not begun, or (never
expected) partial, which is an error.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.conf import ensure_checkpoint_dir
from dimforge.staging import Staging
from dimforge.operators.checks import (check_foreign_keys, check_primary_key, conform,
                                       key_column, table_check_summary)
from dimforge.plans.star import RentalStar
from dimforge.sources.catalog import create_schema, create_table, quote, table_exists
from dimforge.specs import RENTAL_STAR, ColumnSpec, TableSpec

APPEND = "append"
OVERWRITE = "overwrite"

LOAD_LOG = TableSpec("load_log", (
    ColumnSpec("run_id", "string"),
    ColumnSpec("table_name", "string"),
    ColumnSpec("phase", "string"),
    ColumnSpec("rows_before", "bigint"),
    ColumnSpec("rows_built", "bigint"),
    ColumnSpec("logged_at", "timestamp"),
))

SUMMARY_SCHEMA = ("table_name string, rows_built bigint, bad_rows bigint, clash_rows bigint, "
                  "orphan_rows bigint, written boolean, rows_before bigint, rows_in_target bigint")


@dataclass
class TableOutcome:
    table_name: str
    rows_built: int
    bad_rows: int
    clash_rows: int
    orphan_rows: int
    written: bool
    rows_before: int
    rows_in_target: int = 0


@dataclass
class LoadReport:
    """What a load did: one outcome per table, plus lazy detail frames.

    ``clashes`` lists built keys already stored in the target (append mode);
    ``orphans`` lists fact keys with no dimension row, whether enforced or not.
    Both are stored under the shared checkpoint folder and stay readable after
    the load.
    """

    outcomes: list[TableOutcome]
    clashes: DataFrame | None
    orphans: DataFrame | None

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(o.table_name, o.rows_built, o.bad_rows, o.clash_rows, o.orphan_rows, o.written,
                 o.rows_before, o.rows_in_target) for o in self.outcomes]
        return spark.createDataFrame(rows, SUMMARY_SCHEMA)


class _LoadLog:
    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace
        create_table(spark, namespace, LOAD_LOG)
        self.name = quote(namespace, LOAD_LOG.name)

    def entries(self, run_id: str) -> dict[str, dict[str, tuple[int, int]]]:
        rows = (self.spark.table(self.name).where(F.col("run_id") == run_id)
                .select("table_name", "phase", "rows_before", "rows_built").collect())
        out: dict[str, dict[str, tuple[int, int]]] = {}
        for r in rows:
            out.setdefault(r.table_name, {})[r.phase] = (r.rows_before, r.rows_built)
        return out

    def record(self, run_id: str, table: str, phase: str, rows_before: int,
               rows_built: int) -> None:
        now = datetime.datetime.now()
        self.spark.createDataFrame(
            [(run_id, table, phase, rows_before, rows_built, now)],
            "run_id string, table_name string, phase string, rows_before bigint, "
            "rows_built bigint, logged_at timestamp",
        ).write.insertInto(self.name)


def _count(spark: SparkSession, namespace: str, table: str) -> int:
    return spark.table(quote(namespace, table)).count()


def _counts(spark: SparkSession, namespace: str, tables: Sequence[str]) -> dict[str, int]:
    """Row counts of several tables, computed in one job."""
    if not tables:
        return {}
    parts = [spark.table(quote(namespace, t)).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(t).alias("t"), "n") for t in tables]
    return {r.t: r.n for r in _union_all(parts).collect()}


def load_tables(spark: SparkSession, namespace: str, built: Mapping[str, DataFrame],
                specs: Sequence[TableSpec], *, mode: str = APPEND,
                enforce_foreign_keys: bool = False, run_id: str | None = None,
                location: str | None = None,
                on_commit: Callable[[str], None] | None = None) -> LoadReport:
    """Checks and loads ``built[name]`` into ``namespace.name`` for each spec, in
    the order given (dimensions before facts).

    ``mode`` is ``"append"`` (add rows; keys already stored are clashes that
    stop the run) or ``"overwrite"`` (replace the contents of each passing
    table; a failing table keeps its rows).  ``enforce_foreign_keys`` refuses
    a fact with orphan keys or with an unwritten dimension.  ``run_id`` makes
    the run restartable (see the module docstring).  ``on_commit`` is called
    with each table name after its write is committed.
    """
    if mode not in (APPEND, OVERWRITE):
        raise ValueError(f"mode must be {APPEND!r} or {OVERWRITE!r}")
    ensure_checkpoint_dir(spark)
    create_schema(spark, namespace, location)
    for spec in specs:
        create_table(spark, namespace, spec)
    log = _LoadLog(spark, namespace) if run_id else None
    history = log.entries(run_id) if log else {}

    outcomes: dict[str, TableOutcome] = {}
    # Settle tables an earlier attempt of this run already wrote or began.
    for spec in specs:
        phases = history.get(spec.name, {})
        if "committed" in phases:
            before, rows = phases["committed"]
        elif "started" in phases:
            before, rows = phases["started"]
            now = _count(spark, namespace, spec.name)
            if mode == APPEND and now == before + rows:
                log.record(run_id, spec.name, "committed", before, rows)
            elif mode == APPEND and now != before:
                raise RuntimeError(f"{spec.name}: holds {now} rows, expected {before} or "
                                   f"{before + rows}; a write was interrupted partway")
            else:
                continue
        else:
            continue
        outcomes[spec.name] = TableOutcome(spec.name, rows, 0, 0, 0, True, before)

    pending = [s for s in specs if s.name not in outcomes]
    staging = Staging(spark, "load-staging")
    try:
        return _check_and_write(spark, namespace, built, specs, pending, outcomes, staging,
                                mode, enforce_foreign_keys, run_id, log, on_commit)
    finally:
        staging.discard()


def _check_and_write(spark, namespace, built, specs, pending, outcomes, staging, mode,
                     enforce_foreign_keys, run_id, log, on_commit) -> LoadReport:
    staged = {s.name: staging.stage(conform(built[s.name], s), s.name) for s in pending}
    bound = {s.name: staged[s.name] if s.name in staged else conform(built[s.name], s)
             for s in specs}
    by_name = {s.name: s for s in specs}

    def references(spec: TableSpec) -> dict[str, tuple[DataFrame, str]]:
        return {col: (bound[dim], key_column(bound[dim], by_name[dim]))
                for col, dim in spec.foreign_keys.items() if dim in bound}

    # The violation reports outlive the staging folder: they are written once
    # to a report folder of their own, before this load's rows could clash with
    # themselves.
    kept = Staging(spark, "load-report")
    orphan_frames = [check_foreign_keys(staged[s.name], references(s)).select(
        F.lit(s.name).alias("table_name"), "*") for s in pending if references(s)]
    orphans = kept.stage(_union_all(orphan_frames), "orphans") if orphan_frames else None
    # At most one row per declared foreign key.
    orphaned = orphans.select("table_name", "column_name").distinct().collect() if orphan_frames else []

    clash_frames, summaries = [], []
    for spec in pending:
        df = staged[spec.name]
        stored = None
        if mode == APPEND and spec.primary_key:
            stored = spark.table(quote(namespace, spec.name))
            clash_frames.append(check_primary_key({spec.name: (df, spec.primary_key)},
                                                  {spec.name: stored})
                                .join(stored.select(F.col(spec.primary_key).cast("string")
                                                    .alias("key_value")).distinct(),
                                      "key_value", "left_semi"))
        keys = {o.column_name: orphans.where((F.col("table_name") == o.table_name)
                                             & (F.col("column_name") == o.column_name))
                for o in orphaned if o.table_name == spec.name}
        summaries.append(table_check_summary(df, spec, stored, keys, enforce_foreign_keys)
                         .select(F.lit(spec.name).alias("table_name"), "*"))
    # All summaries in one job, and the target row counts in another.
    checked = {r.table_name: r for r in _union_all(summaries).collect()} if summaries else {}
    before = _counts(spark, namespace, [s.name for s in pending])
    for spec in pending:
        r = checked[spec.name]
        outcomes[spec.name] = TableOutcome(spec.name, r.rows_built, r.bad_rows, r.clash_rows,
                                           r.orphan_rows, False, before[spec.name])

    clashes = kept.stage(_union_all(clash_frames), "clashes") if clash_frames else None

    stop_all = any(outcomes[s.name].clash_rows > 0 for s in pending)
    for spec in specs:
        o = outcomes[spec.name]
        if spec.name not in staged:
            continue
        ok = not stop_all and o.bad_rows == 0
        if enforce_foreign_keys and spec.foreign_keys:
            ok = ok and all(outcomes[d].written for d in spec.foreign_keys.values()
                            if d in outcomes)
        if not ok:
            continue
        target = quote(namespace, spec.name)
        if log:
            log.record(run_id, spec.name, "started", o.rows_before, o.rows_built)
        staged[spec.name].write.insertInto(target, overwrite=(mode == OVERWRITE))
        if log:
            log.record(run_id, spec.name, "committed", o.rows_before, o.rows_built)
        o.written = True
        if on_commit:
            on_commit(spec.name)

    after = _counts(spark, namespace, [s.name for s in specs])
    for spec in specs:
        outcomes[spec.name].rows_in_target = after[spec.name]
    return LoadReport([outcomes[s.name] for s in specs], clashes, orphans)


def _union_all(frames: list[DataFrame]) -> DataFrame | None:
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_star(spark: SparkSession, source, namespace: str = "warehouse", *,
              mode: str = APPEND, enforce_foreign_keys: bool = False,
              run_id: str | None = None, location: str | None = None,
              on_commit: Callable[[str], None] | None = None) -> LoadReport:
    """Builds the rental star from ``source`` (see ``RentalStar``) and loads its
    six tables into ``namespace``: customer, staff, date, store, film, then
    factRental."""
    built = RentalStar(source).tables()
    return load_tables(spark, namespace, built, RENTAL_STAR, mode=mode,
                       enforce_foreign_keys=enforce_foreign_keys, run_id=run_id,
                       location=location, on_commit=on_commit)


def load_dimension(spark: SparkSession, source, table: str, namespace: str = "warehouse", *,
                   mode: str = APPEND, location: str | None = None) -> LoadReport:
    """Builds and loads one star table on its own (for example ``"staff"``)."""
    spec = {s.name: s for s in RENTAL_STAR}[table]
    built = {table: RentalStar(source).tables()[table]}
    return load_tables(spark, namespace, built, [spec], mode=mode, location=location)


__all__ = ["APPEND", "OVERWRITE", "LoadReport", "TableOutcome", "load_tables", "load_star",
           "load_dimension", "table_exists"]
