"""What the text operators share: whitespace, scratch tables and table reads."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.staging import Staging

# The six ASCII whitespace characters: words are what stands between them.
WHITESPACE = " \t\n\x0b\x0c\r"


PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def importable(spark: SparkSession) -> None:
    """Lets local Python workers import this package from where it was loaded.

    Needed where the package is not installed, as in a checkout.
    """
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), PACKAGE_ROOT])


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    importable(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def staging(spark: SparkSession, label: str) -> Staging:
    """Staging tables in the shared checkpoint folder.

    A session that names no such folder gets a temporary one; that only works
    where all executors run on this machine, as in tests.
    """
    context = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor reaches")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="dimforge-"))
    return Staging(spark, label)


def text_of(column: str = "text") -> Column:
    """The text as it is, or an empty one where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: what stands between runs of ASCII whitespace."""
    spaced = F.regexp_replace(text, "[\\t\\n\\x0B\\f\\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def without_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, "[ \\t\\n\\x0B\\f\\r]+", "")


def numbered(rows: DataFrame, group: str, order: list[str], tables: Staging, name: str) -> DataFrame:
    """Adds each row's ``place`` in its group, from 0 on, and the group's ``total``.

    ``rows`` is a stored table.  Rows are dealt out by ranges and sorted there, so
    a group of any size spreads over many tasks; only the counts of each group and
    range are added up.  Nulls come first and are a group too.  Rows equal in all
    keys follow each other in any order.
    """
    keys = [group, *order, "tie"]
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    # Within a range the ids ascend by one; their upper bits number the ranges.
    ordered = tables.stage(tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie").withColumn(
        "at", F.monotonically_increasing_id()), name)
    runs = ordered.groupBy(F.col(group).alias("run_of"), F.shiftright("at", 33).alias("run")).agg(
        F.min("at").alias("run_start"), F.count("*").alias("run_length"))
    of_group = Window.partitionBy("run_of")
    runs = runs.withColumn("total", F.sum("run_length").over(of_group)).withColumn("run_before", F.sum(
        "run_length").over(of_group.orderBy("run")) - F.col("run_length"))
    placed = ordered.join(runs, F.col(group).eqNullSafe(F.col("run_of")) & (F.shiftright("at", 33) == F.col("run")))
    return placed.withColumn("place", F.col("run_before") + F.col("at") - F.col("run_start")).drop(
        "at", "run_of", "run", "run_start", "run_length", "run_before")
