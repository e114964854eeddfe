"""Staging tables in the shared checkpoint folder.

A staged table is written once as Parquet under ``spark.checkpoint.dir`` and
read back, which cuts its lineage (a lost executor re-reads the stored files
instead of recomputing the sources) and keeps it compressed and columnar,
unlike a row checkpoint.  Each staging folder is new and unique, and
``discard`` removes only folders that ``stage`` created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.conf import new_scratch_dir


class Staging:
    """The staging folders of one run."""

    def __init__(self, spark: SparkSession, label: str = "staging"):
        self.spark = spark
        self.root = new_scratch_dir(spark, label)
        self.made: list[str] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.made.append(path)
        return self.spark.read.parquet(path)

    def discard(self) -> None:
        """Removes the run's staging folder, which only this object wrote to."""
        if not self.made:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        root.getFileSystem(conf).delete(root, True)
        self.made.clear()
