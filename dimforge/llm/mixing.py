"""Mixing sources to target weights by systematic sampling.

A source's documents stand in a row, ordered by size.  Each is expected in the
mix as often as its source's target asks for; these expectations are added up
along the row, from one random offset on, and a document is taken once for each
whole number that its own part crosses.  Since neighbours are of like size, the
words taken differ from the target by no more than the largest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, numbered, staging, text_of, words_of
from dimforge.staging import Staging

WEIGHTS = (1, 2, 3)
# How often a document may be repeated.
MOST_COPIES = 3
SEED = 20_240_601


def targets(sources: DataFrame, tables: Staging, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target``: how many words to take from each source.

    ``sources`` has ``source_size`` and ``weight`` (whole numbers).  All targets
    add up to all sizes.  None is above ``most`` times its source's size; what it
    would have beyond that goes to the others by weight.
    """
    sources = tables.stage(sources, "weighted")
    cap = F.col("source_size") * most
    size, capped, share = sources.agg(F.sum("source_size")).first()[0] or 0, -1, 0.0
    while True:
        # Only these sums reach the driver.  Each pass caps more sources, or it is the last.
        full = cap <= share * F.col("weight")
        n, taken, weight = sources.agg(F.count_if(full), F.sum(F.when(full, cap)),
                                       F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not weight:
            return sources.withColumn("target", F.least(cap.cast("double"), share * F.col("weight")))
        capped, share = n, (size - (taken or 0)) / weight


def planned(docs: DataFrame, source: str = "source", size: str = "size", weights: tuple[int, ...] = WEIGHTS,
            most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies``, how often the mix holds each row.

    Sources take the weights in turn, in order of their names; null is a source
    and comes last.  Rows of a source without words are taken as often as others
    of size 0: it doesn't change the mix.  Repeated rows are taken or left one by
    one.  The plan depends on the rows and the seed alone, not on their order.
    All columns are kept and must be of types that Spark can hash and sort.
    """
    tables = staging(docs.sparkSession, "mixing")
    rows = tables.stage(docs.select(
        F.col(source).alias("of"), F.col(size).alias("words"), F.xxhash64(F.lit(seed), *docs.columns).alias("shuffled"),
        F.struct("*").alias("row")), "rows")
    sizes = tables.stage(rows.groupBy("of").agg(F.sum("words").alias("source_size")).select(
        F.lit(0).alias("all"), F.col("of").isNull().alias("unnamed"), "of", "source_size"), "sources")
    turns = F.array(*map(F.lit, weights))
    weighted = numbered(sizes, "all", ["unnamed", "of"], tables, "ordered-sources").select(
        "of", "source_size", turns[(F.col("place") % len(weights)).cast("int")].alias("weight"))
    goals = targets(weighted, tables, most).select(F.col("of").alias("name"), "source_size", "target")
    placed = numbered(rows, "of", ["words", "shuffled"], tables, "ordered")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A fraction of few bits stays exact when it is added to large sums.
    offset = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(1 << 16)) / (1 << 16)
    crossed = F.floor((F.col("place") + 1) * expected + offset) - F.floor(F.col("place") * expected + offset)
    return placed.join(goals, F.col("of").eqNullSafe(F.col("name"))).select(
        "row.*", "source_size", "target", crossed.alias("copies"))


def emitted(plan: DataFrame) -> DataFrame:
    """The mix itself: each row as often as planned, numbered by ``copy`` from 1 on."""
    taken = plan.filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = documents(spark, source_dir).select(
        "doc_id", "source", F.size(words_of(text_of())).cast("long").alias("size"))
    return planned(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
