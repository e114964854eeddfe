"""Exact duplicates by radix partitioning, most significant bytes first.

Documents are split into groups by their first bytes, the groups by the next
ones, and so on.  A group is done when it holds one document, or when all its
texts have ended.  Texts are compared byte by byte and no digest decides.  Each
round compares more bytes than the last, so their number grows with the
logarithm of the longest repeated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, staging, text_of, without_whitespace

FIRST_BYTES = 128
GROWTH = 16


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are after all white space is taken out; null
    counts as empty.  The longest original text of a group stays, then the
    smallest id, null ids last.  Rows that share an id are told apart by
    ``group_size`` alone: give ``id_col`` values that are unique where each
    such row needs its own verdict.

    Groups are counted before they are shuffled, and their counts joined back
    by an ordinary join, whose large groups Spark can split.
    """
    tables = staging(docs.sparkSession, "exact-dedup")
    plain = without_whitespace(text_of(text_col))
    todo = docs.select(
        F.col(id_col).alias("doc_id"), F.char_length(text_of(text_col)).alias("n_chars"),
        F.sha2(plain, 256).alias("text_sha256"), plain.cast("binary").alias("rest"))
    # ``head`` holds the bytes compared so far, ``rest`` those that follow.
    todo = todo.select("doc_id", "n_chars", "text_sha256",
                       F.substring("rest", 1, FIRST_BYTES).alias("head"),
                       F.expr(f"substring(rest, {FIRST_BYTES + 1})").alias("rest"))
    done, compared, level = [], FIRST_BYTES, 0
    while True:
        groups = todo.groupBy("head").agg(
            F.count("*").alias("group_size"),
            F.max(F.octet_length("rest")).alias("longest_rest"),
            F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))).alias("first"))
        split = todo.join(groups, "head").withColumn(
            "ended", (F.col("group_size") == 1) | (F.col("longest_rest") == 0))
        following = compared * (GROWTH - 1)
        unfinished = ~F.col("ended")
        result = tables.stage(split.select(
            "doc_id", "n_chars", "text_sha256", "ended", "group_size",
            F.col("first.doc_id").alias("keep_id"),
            F.when(unfinished, F.concat("head", F.substring("rest", 1, following))).alias("head"),
            F.when(unfinished, F.expr(f"substring(rest, {following + 1})")).alias("rest"),
        ), f"round-{level}")
        done.append(result.filter("ended").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256"))
        todo = result.filter(unfinished).select("doc_id", "n_chars", "text_sha256", "head", "rest")
        if todo.isEmpty():
            break
        compared += following
        level += 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of them stays."""
    return duplicate_groups(documents(spark, source_dir))
