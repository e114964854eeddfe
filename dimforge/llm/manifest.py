"""A manifest that proves which documents a data set holds.

Each document's digest is a leaf of a hash tree: three neighbours make a parent,
up to one root for each group, such as a source, and from these to the root of
the data set.  Publishing the root fixes every document; a document's path lets
anyone check it against the root without the others.

Digests are hexadecimal text.  An aligned block of 243 neighbours keeps each of
its levels as one string, so parents are digests of substrings of fixed width and
a node's siblings are what stands beside it.  The roots of blocks are neighbours
again, in blocks of their own, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.common import numbered, staging
from dimforge.staging import Staging

FAN_OUT = 3
LEVELS = 5
BLOCK = FAN_OUT**LEVELS
DIGEST = 64
RUN = FAN_OUT * DIGEST


def leaf_digest(*columns: Column) -> Column:
    """One digest of several values, each led by its length in bytes; nulls are ``-``."""
    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(sized, columns)), 256)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(1), F.length(level), F.lit(RUN))
    return F.array_join(F.transform(runs, lambda at: F.sha2(F.substring(level, at, F.lit(RUN)), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """What stands before and after the node at ``place`` in its run of three."""
    run = F.substring(level, F.floor(place / FAN_OUT).cast("int") * RUN + 1, F.lit(RUN))
    own = (place % FAN_OUT).cast("int") * DIGEST
    return F.struct(F.substring(run, F.lit(1), own).alias("left"),
                    F.substring(run, own + DIGEST + 1, F.lit(RUN)).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """The nodes in blocks, with each level of the block up to its root."""
    blocks = nodes.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.digest", ""))
    for k in range(LEVELS):
        # A group ends with the level that has one node; one of several blocks has all levels.
        blocks = blocks.withColumn(f"level{k + 1}", F.when(
            F.col("total") > FAN_OUT**k, _parents(F.col(f"level{k}"))))
    return blocks.withColumn("digest", F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)]))


def _paths(blocks: DataFrame) -> DataFrame:
    """Each member of the blocks with its siblings below the block's root, before those in ``above``."""
    def path(member: Column) -> Column:
        place = member["place"] % BLOCK
        steps = [F.when(F.col(f"level{k + 1}").isNotNull(), _siblings(
            F.col(f"level{k}"), F.floor(place / FAN_OUT**k))) for k in range(LEVELS)]
        return F.concat(F.array_compact(F.array(*steps)), F.col("above"))

    members = F.transform("members", lambda m: F.struct(
        m["place"].alias("place"), m["digest"].alias("digest"), m["row"].alias("row"), path(m).alias("path")))
    return blocks.select("group", "top", F.explode(members).alias("m")).select("group", "top", "m.*")


def _trees(nodes: DataFrame, tables: Staging, name: str) -> DataFrame:
    """``row``, ``digest``, ``path`` and ``top``, the root of its group, for each node.

    ``nodes`` has ``group``, ``place``, ``total``, ``digest`` and ``row``.
    """
    stories = []
    while not stories or not stories[-1].filter(F.col("total") > BLOCK).isEmpty():
        if stories:
            nodes = stories[-1].select(
                "group", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest",
                F.lit(None).cast("int").alias("row"))
        stories.append(tables.stage(_blocks(nodes), f"{name}-{len(stories)}"))
    placed = _paths(stories.pop().withColumn("top", F.col("digest")).withColumn(
        "above", F.array().cast("array<struct<left:string,right:string>>")))
    while stories:
        over = placed.select(F.col("group").alias("of"), F.col("place").alias("at"), "top", F.col("path").alias("above"))
        below = stories.pop()
        placed = _paths(below.join(over, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))))
    return placed


def sealed(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to each row with a leaf digest.

    Leaves stand in ``order`` within their group, groups by name; nulls come first
    in both.  Rows equal in ``order`` stand by their leaves, so repeated rows make
    several equal leaves.  A group of one leaf has it as its subroot, and a single
    group's subroot is the root.  An empty table gives an empty one.  The other
    columns are kept and must be of types that Spark can sort.
    """
    tables = staging(leaves.sparkSession, "manifest")
    rows = tables.stage(leaves.select(
        F.col(group).alias("group"), F.col(order).alias("by"), F.col(leaf).alias("digest"),
        F.struct("*").alias("row")), "leaves")
    placed = _trees(numbered(rows, "group", ["by", "digest"], tables, "ordered"), tables, "tree")
    subroots = tables.stage(placed.select("group", "top").distinct().select(
        F.lit(0).alias("all"), F.col("group").alias("row"), F.col("top").alias("digest")), "subroots")
    listed = numbered(subroots, "all", ["row"], tables, "ordered-subroots").withColumnRenamed("all", "group")
    roots = _trees(listed, tables, "top").select(
        F.col("row").alias("of"), F.col("top").alias("root"), F.col("path").alias("above"))
    return placed.join(roots, F.col("group").eqNullSafe(F.col("of"))).select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path"))


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and its path lead to; another than the published one shows a change."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: str | Column = "path") -> Column:
    """One digest of all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
