"""Session settings the library is tuned for, and shared scratch space.

Nothing here starts or configures a session by itself: callers own their
``SparkSession``.  ``recommended_settings`` lists the options the plans in this
package are designed around, so that a job can pass them to its builder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured shuffle sizes: it turns a
# sort-merge join into a broadcast join only when the side it measured is small,
# splits skewed partitions of a join, and merges tiny partitions.  The plans in
# this package leave join strategy to it instead of forcing broadcasts.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Split a skewed join partition even when that costs the following
    # aggregation its own shuffle: the fact groups right after joining on the
    # staff key, and a staff member holding a large share of the rentals
    # would otherwise be joined and grouped in one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # At planning time only scans of tables whose files total at most 1 MB
    # (fixed lookups such as languages or countries) are broadcast; anything
    # that grows with the data is broadcast only after adaptive execution has
    # measured its shuffle output under the adaptive threshold above, and
    # otherwise stays a sort-merge join.
    "spark.sql.autoBroadcastJoinThreshold": "1MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def recommended_settings() -> dict[str, str]:
    """Return a copy of the settings the library's plans assume."""
    return dict(RECOMMENDED_SETTINGS)


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staging tables, stream checkpoints and load logs go under it, never under
    a machine-local temporary folder.  The setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared scratch root (not created)."""
    return f"{shared_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared scratch root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_scratch_root(spark))
