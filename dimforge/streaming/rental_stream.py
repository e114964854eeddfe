"""The rental fact and the date dimension, kept current from arriving files.

Rentals arrive as Parquet files in a landing folder; the other sources are
static.  The same queries serve both ways of running: as a scheduled run they
process what has arrived and stop, as a stream they keep going.  Each batch is
stored with ``foreachBatch``:

* Spark's checkpoint records which files each batch holds and replays an
  unfinished batch with the same number and files.  A repeated batch replaces
  its own counts (``dimforge.plans.incremental``), so a stop and restart
  neither loses nor double-counts a row.
* The date dimension appends only days not yet stored (an anti-join against
  the stored days), so replays and late rows that bring back old days add
  nothing twice.

Late rows are never dropped: no watermark evicts anything, and no streaming
state grows with the fact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimforge.functions import date_key, date_parts
from dimforge.plans.incremental import Dimensions, read_or_none, store_counts

DIM_DATE_SCHEMA = "sk_date date, quarter int, year int, month int, day int"


def rental_stream(spark: SparkSession, landing: str, schema: StructType | str,
                  files_per_batch: int = 1000, max_file_age: str = "36500d") -> DataFrame:
    """The files of a landing folder as a stream, oldest first.

    A file counts as new by its name, not its time: one that becomes visible
    late, or was copied with its old time, is read as well, unless it is
    ``max_file_age`` older than the newest.  Spark remembers the names of all
    files within that age, so a folder of many millions needs a shorter one.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", max_file_age)
            .parquet(landing))


def start_fact_stream(spark: SparkSession, rentals: DataFrame, dims: Dimensions | Callable[[], Dimensions],
                      fact_path: str, checkpoint: str, available_now: bool = True,
                      on_stored: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keeps the fact at ``fact_path`` current from the ``rentals`` stream.

    ``checkpoint`` holds the stream's progress.  With ``available_now`` the
    query processes what has arrived and stops; otherwise it keeps running.  A query
    that keeps running needs ``dims`` as a function, which is called for each batch:
    fixed lookups would drop the rentals of copies, staff and stores added later.
    ``on_stored`` is called with a batch's number once its counts are stored
    and before Spark marks it as done, so it may be called again after a stop.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        # Spark gives each new checkpoint an id, so a fresh one never replaces the counts of another.
        writer = spark.read.json(f"{checkpoint}/metadata").first().id
        lookups = dims() if callable(dims) else dims
        store_counts(lookups.fact_of(batch), fact_path, writer, batch_id)
        if on_stored:
            on_stored(batch_id)

    writer = rentals.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def new_days(batch: DataFrame, stored_days: DataFrame | None) -> DataFrame:
    """Date-dimension rows for the days of ``batch`` not in ``stored_days``."""
    days = batch.select(date_key("rental_date").alias("sk_date")).distinct()
    if stored_days is not None:
        days = days.join(stored_days.select("sk_date"), "sk_date", "left_anti")
    return days.select("sk_date", *[c.alias(n) for n, c in date_parts("sk_date").items()])


def start_dim_date_stream(spark: SparkSession, rentals: DataFrame, dim_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the date dimension at ``dim_path`` current from the ``rentals`` stream."""
    def append_new(batch: DataFrame, batch_id: int) -> None:
        stored = read_or_none(spark, dim_path, DIM_DATE_SCHEMA)
        new_days(batch, stored).coalesce(1).write.mode("append").parquet(dim_path)

    writer = rentals.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_dim_date(spark: SparkSession, dim_path: str) -> DataFrame:
    stored = read_or_none(spark, dim_path, DIM_DATE_SCHEMA)
    return stored if stored is not None else spark.createDataFrame([], DIM_DATE_SCHEMA)


__all__ = ["rental_stream", "start_fact_stream", "start_dim_date_stream", "new_days",
           "read_dim_date"]
