"""How many copies of each film are on the shelf now, kept current from arriving rentals.

Spark's streaming state holds the newest rental of each copy, so it grows with the
copies and not with the rentals, and no late row is dropped.  After each batch the
running result is written as a new version of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimforge.plans.availability import film_availability, newest_rentals
from dimforge.sources.parts import PartedTable

AVAILABILITY_SCHEMA = "store_id bigint, film_id bigint, copies bigint, available bigint"


def availability_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, AVAILABILITY_SCHEMA)


def start_availability_stream(rentals: DataFrame, inventory: DataFrame, table: PartedTable, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keeps ``table`` current from the ``rentals`` stream.

    ``checkpoint`` holds the stream's progress and state; a table has one of its own.
    A batch that is repeated after a stop writes its version again.
    """
    def store(newest: DataFrame, batch: int) -> None:
        table.write(film_availability(newest, inventory).withColumn("part", F.lit("all")), batch)

    writer = newest_rentals(rentals).writeStream.outputMode("complete").foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
