"""Incremental maintenance of the rental fact.

A batch of newly arrived rentals is counted by the five keys and stored in a
folder of its own, named by its writer and batch number.  Counts add up in any
order, so:

* no earlier counts are ever rewritten, and a stop can't lose them;
* a batch that is repeated after a failure replaces its own folder and nothing else;
* several writers can add to one fact at the same time;
* a batch costs in proportion to its rentals, however many days they fall on.

``merge_batches`` then adds the new batches to the stored fact, which holds each key
once.  It rewrites only the months that the batches touch, and together with them
stores how far it got, so a merge that stops changes nothing and can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.conf import ensure_checkpoint_dir
from dimforge.plans.star import FACT_KEYS, build_fact_rental
from dimforge.sources.parts import PartedTable, matching_paths, parts_of

STORE_SCHEMA = ("sk_customer bigint, sk_date date, sk_store bigint, sk_film bigint, "
                "sk_staff bigint, count_rentals int")
# Shares of a month that are merged side by side.
SHARES = 32
STORE_COLUMNS = ["sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff", "count_rentals"]


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing is stored yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in (e.getCondition() or ""):
            return None
        raise


def store_counts(counts: DataFrame, fact_path: str, writer: str, batch: int) -> None:
    """Adds the counts of one batch to the fact; a repeated batch counts once.

    A writer numbers its batches in ascending order.
    """
    counts.select(*STORE_COLUMNS).write.mode("overwrite").parquet(
        f"{fact_path}/batches/writer={writer}/batch={batch}")


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*FACT_KEYS).agg(F.sum("count_rentals").cast("int").alias("count_rentals")).select(
        *STORE_COLUMNS)


def _added_up_by_month(counts: DataFrame) -> DataFrame:
    """The same counts, with each share of a month in one task.

    They are shuffled once, for adding up and for storing by month.
    """
    month = F.year("sk_date") * 12 + F.month("sk_date")
    share = month * SHARES + F.pmod(F.xxhash64(*FACT_KEYS), F.lit(SHARES)).cast("int")
    dealt = counts.withColumn("share", share).repartition("share")
    return dealt.groupBy("share", *FACT_KEYS).agg(F.sum("count_rentals").cast("int").alias("count_rentals")).select(
        *STORE_COLUMNS)


def _months(spark: SparkSession, fact_path: str) -> PartedTable:
    return PartedTable(spark, f"{fact_path}/months", STORE_SCHEMA)


def _new_batches(spark: SparkSession, fact_path: str) -> tuple[int, dict[str, int], list[str]]:
    """The last merge, the last batch of each writer after the next one, and the folders not yet merged."""
    change = max(_months(spark, fact_path).changes(), default=-1)
    last = {} if change < 0 else {
        r.writer: r.batch for r in spark.read.parquet(f"{fact_path}/merged/change={change}").collect()}
    upto, folders = dict(last), []
    for mark in matching_paths(spark, f"{fact_path}/batches/writer=*/batch=*/_SUCCESS"):
        folder = mark.removesuffix("/_SUCCESS")
        writer, batch = folder.split("/writer=")[-1].split("/batch=")
        if int(batch) > last.get(writer, -1):
            folders.append(folder)
            upto[writer] = max(int(batch), upto.get(writer, -1))
    return change, upto, folders


def merge_batches(spark: SparkSession, fact_path: str) -> None:
    """Adds the counts of all batches stored since the last merge to the stored fact."""
    change, upto, folders = _new_batches(spark, fact_path)
    if not folders:
        return
    table, month = _months(spark, fact_path), F.date_format("sk_date", "yyyy-MM")
    counts = spark.read.schema(STORE_SCHEMA).parquet(*folders)
    stored = table.read(parts_of(counts.select(month.alias("part"))))
    # The marks count only once the months are stored under the same number.
    spark.createDataFrame(sorted(upto.items()), "writer string, batch long").coalesce(1).write.mode(
        "overwrite").parquet(f"{fact_path}/merged/change={change + 1}")
    merged = _added_up_by_month(stored.unionByName(counts)).withColumn("part", month)
    # Dealt out by month already.
    table.write(merged, change + 1, True)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The maintained fact, one row per key (empty if nothing is stored yet).

    Batches that are not merged yet are added up with it.  A condition on
    ``sk_date`` or another key reaches the stored files.
    """
    _, _, folders = _new_batches(spark, fact_path)
    stored = _months(spark, fact_path).read()
    return _added_up(stored.unionByName(spark.read.schema(STORE_SCHEMA).parquet(*folders))) if folders else stored


@dataclass
class Dimensions:
    """The static lookups the fact needs: copies, and the film, staff and store
    dimensions."""

    inventory: DataFrame
    dim_film: DataFrame
    dim_staff: DataFrame
    dim_store: DataFrame

    def fact_of(self, rentals: DataFrame) -> DataFrame:
        return build_fact_rental(rentals, self.inventory, self.dim_film, self.dim_staff,
                                 self.dim_store)

    def materialized(self) -> "Dimensions":
        """The same lookups checkpointed, so every batch reuses them without
        rebuilding them from the sources."""
        ensure_checkpoint_dir(self.inventory.sparkSession)
        return Dimensions(*(df.checkpoint(eager=True) for df in
                            (self.inventory, self.dim_film, self.dim_staff, self.dim_store)))
