"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit for each failed rule, so that a later change of policy, or the
question what a rule alone costs, is answered from the ledger without reading a
text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, text_of, without_whitespace, words_of

WINDOW = 8

# name -> SQL condition under which a document fails.  A rule's bit is its
# position; new rules are added at the end so that stored ledgers stay valid.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines > 10 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_exclamations > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_passages"))
CURRENT_POLICY = Policy("2", tuple(RULES))


def _count_of(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``fail_bits``.

    A null text counts as empty: no words, and so it fails ``few_words``.
    Repeated rows and repeated ids each keep their own row.  No shuffle: each
    text is measured where it is read.
    """
    text = text_of(text_col)
    lines = docs.select(
        F.col(id_col).alias("doc_id"),
        words_of(text).alias("words"),
        F.char_length(without_whitespace(text)).cast("long").alias("word_chars"),
        _count_of(text, "[#*$%&|<>]").cast("long").alias("n_symbols"),
        _count_of(text, "!").cast("long").alias("n_exclamations"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")).alias("lines"),
    )
    hashed = lines.select(
        "doc_id", "word_chars", "n_symbols", "n_exclamations",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = hashed.withColumn("windows", F.when(
        F.size("hashes") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))).drop("hashes")
    # Only texts in which some window comes back are looked at closely.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )).drop("windows")
    starts = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda x, j:
                 F.coalesce(F.get("ordered", j - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get("ordered", j + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))).drop("ordered")
    # A repeated window adds the words up to the next one's start.
    measured = starts.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("starts", lambda x, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - x, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0).cast("long"))).drop("starts")
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, fails in enumerate(RULES.values())]
    # As a generated row the ledger is finished before anything filters it; a
    # filter pushed into the measurements would repeat them for each mention.
    measured = measured.withColumn("fail_bits", sum(bits[1:], bits[0]))
    return measured.select("doc_id", F.inline(F.array(F.struct(*measured.columns[1:]))))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that fail it alone.

    The ledger is first counted per pattern of bits, so that what is shuffled
    grows with the patterns and not with the documents.
    """
    patterns = ledger_rows.groupBy(
        F.col("fail_bits").bitwiseAND(F.lit(policy.mask).cast("long")).alias("bits")
    ).agg(F.count("*").alias("n"))
    bits = F.array(*[F.struct(F.lit(rule).alias("rule"),
                              F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                     for rule in policy.rules])
    rules = patterns.select("bits", "n", F.inline(bits))
    return rules.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    return ledger(documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(CURRENT_POLICY).alias("kept"),
        "n_lines", "n_exclamations", "fail_bits")
