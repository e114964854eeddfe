"""Connected components: which nodes are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.staging import Staging


def connected_components(edges: DataFrame, tables: Staging, name: str = "components") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node with an edge.

    ``edges`` has columns ``a`` and ``b`` of one sortable type, in either direction;
    repeats and loops don't matter.

    Two steps alternate until nothing changes.  The first links a node's larger
    neighbours to its smallest one; the second does so with a node and its smaller
    ones.  Chains halve with each round, and a component ends as a star around its
    smallest node.  Each round is stored, so a lost executor costs one round at most.
    No node's neighbours are gathered: only their minimum is.
    """
    def relinked(pairs: DataFrame) -> DataFrame:
        """``v`` of each pair, and ``u`` itself, linked to the smallest of ``u`` and its neighbours."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        moved = pairs.join(least, "u").select(F.col("v").alias("a"), F.col("root").alias("b"), F.col("u"))
        return moved.unionByName(least.select(F.col("u").alias("a"), F.col("root").alias("b"), "u"))

    links, before, level = edges.select("a", "b").filter("a != b").distinct(), None, 0
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = relinked(both).filter("a > u").select("a", "b").distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        links = tables.stage(relinked(down).filter("a != b").select("a", "b").distinct(), f"{name}-{level}")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, level = after, level + 1
