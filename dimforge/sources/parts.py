"""Stored tables that change by replacing whole parts.

Each change writes the parts it touches, such as months or groups of customers, to
a folder of its own, numbered in order.  A reader takes each part from the latest
finished change that wrote it.  Nothing stored is ever rewritten, so readers are not
disturbed, a change that stops halfway is not seen (its folder lacks Spark's mark of
success), and repeating a change replaces nothing but its own folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Stored files and folders whose paths fit a pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


class PartedTable:
    """The table stored under ``path``, with the columns of ``schema`` (DDL text).

    A row's part is text that follows from its key, so that equal keys share one.
    A part can't become empty.  ``outdated`` lists folders that no reader of the
    latest state needs, for the storage's own clean-up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _names(self, pattern: str) -> list[str]:
        return matching_paths(self.spark, f"{self.path}/{pattern}")

    def changes(self) -> list[int]:
        """The numbers of all finished changes."""
        return sorted(int(name.split("/")[-2].split("=")[1]) for name in self._names("change=*/_SUCCESS"))

    def _latest(self, before: int | None) -> dict[str, str]:
        finished = {n for n in self.changes() if before is None or n < before}
        folders = [(int(name.split("/")[-2].split("=")[1]), name) for name in self._names("change=*/part=*")]
        return {name.split("/part=")[-1]: name for n, name in sorted(folders) if n in finished}

    def read(self, parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all or some parts, as they are now or were ``before`` a change."""
        latest = self._latest(before)
        wanted = latest.keys() if parts is None else latest.keys() & set(parts)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[latest[p] for p in sorted(wanted)])

    def write(self, rows: DataFrame, change: int, dealt_out: bool = False) -> None:
        """Replaces every part that occurs in ``rows``, which have the table's columns and ``part``.

        Rows that are ``dealt_out`` already, each part to few tasks, are written where they are.
        """
        rows = rows if dealt_out else rows.hint("rebalance", "part")
        # Overwriting part by part would leave no mark of success.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("part").parquet(f"{self.path}/change={change}"))

    def outdated(self) -> list[str]:
        latest = set(self._latest(None).values())
        return sorted(name for name in self._names("change=*/part=*") if name not in latest)


def parts_of(rows: DataFrame) -> list[str]:
    """The parts that occur in ``rows``: as many at most as the table has."""
    return [r.part for r in rows.select("part").distinct().collect()]


def hashed_part(key: str, parts: int) -> Column:
    """One of so many parts, by a hash of the key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")
