"""URL filter: rules by host and path, and two character models for the rest.

One model is learned from accepted addresses and one from rejected ones.  Each
predicts a character from up to four before it and falls back on shorter
contexts where longer ones are rare.  An address is rejected when the rejected
model explains it better, per character, than a calibrated difference allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import staging

ORDER = 4
# Weight of the shorter context's estimate, in characters seen.
BACKOFF = 5.0
# Characters that the models tell apart: letters, the digit class and marks.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0.-_/~%=+^$"
# Share of accepted examples that calibration may reject.
FALSE_REJECTIONS = 0.001

# Words in a host name by which examples are labelled as rejected.
REJECTED_WORDS = (
    "ads", "adult", "bets", "betting", "bingo", "casino", "gambling", "jackpot", "loans",
    "lottery", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx",
)


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both are empty where the address is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), "(?s)^.*?://(.*)$", 1)
    return pages.withColumns({
        "host": lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    })


def with_rule(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``rule`` and ``rule_verdict`` of the longest rule that fits, else nulls.

    A rule fits its host and that host's subdomains where the path starts with
    the rule's.  Of equally long ones the first listed wins.
    """
    fits = [(rule, ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
             & F.col("path").startswith(rule.path))
            for rule in sorted(rules, key=lambda r: -len(str(r)))]
    nothing = F.lit(None).cast("string")
    return pages.withColumns({
        "rule": F.coalesce(*[F.when(fit, str(rule)) for rule, fit in fits], nothing),
        "rule_verdict": F.coalesce(*[F.when(fit, rule.verdict) for rule, fit in fits], nothing),
    })


def _grams(pages: DataFrame) -> DataFrame:
    """A row per character of host and path, with the characters before it."""
    known = F.regexp_replace(F.regexp_replace(
        lower_ascii(F.concat("host", "path")), "[0-9]+", "0"), "[^a-z0._/~%=+-]", "_")
    padded = F.concat(F.lit("^" * ORDER), known, F.lit("$"))
    return pages.withColumn("padded", padded).select("*", F.explode(
        F.sequence(F.lit(1), F.char_length("padded") - ORDER)).alias("at")).withColumn(
        "gram", F.expr(f"substring(padded, at, {ORDER + 1})")).drop("padded", "at")


def train(examples: DataFrame) -> DataFrame:
    """Log-likelihood ratio, accepted over rejected, of each character after its context.

    ``examples`` has ``host``, ``path`` and ``rejected``.  Only counts per
    distinct gram are shuffled; their number is bounded by the alphabet.
    """
    counts = _grams(examples).groupBy("gram").agg(
        F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected"))
    model = None
    for order in range(1, ORDER + 1):
        seen = counts.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(
            F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        context = F.expr(f"left(gram, {order})")
        totals = seen.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        seen = seen.withColumn("context", context).join(totals, "context")
        if model is None:
            seen = seen.withColumns({"p_a": F.lit(1 / len(ALPHABET)), "p_r": F.lit(1 / len(ALPHABET))})
        else:
            seen = seen.withColumn("shorter", F.expr(f"right(gram, {order})")).join(
                model.withColumnRenamed("gram", "shorter"), "shorter")
        model = seen.select(
            "gram",
            ((F.col("a") + BACKOFF * F.col("p_a")) / (F.col("all_a") + BACKOFF)).alias("p_a"),
            ((F.col("r") + BACKOFF * F.col("p_r")) / (F.col("all_r") + BACKOFF)).alias("p_r"))
    return model.select("gram", F.log(F.col("p_a") / F.col("p_r")).alias("ratio"))


def likelihood_ratio(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """``host``, ``path`` and the mean log ratio per character, for each distinct address."""
    distinct = addresses.select("host", "path").distinct()
    return _grams(distinct).join(model, "gram").groupBy("host", "path").agg(F.avg("ratio").alias("ratio"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES,
          rejected_words: tuple[str, ...] = REJECTED_WORDS) -> DataFrame:
    """A verdict for every row of ``page_id`` and ``url``, repeated rows too.

    Where no rule fits, the character models decide.  They learn from all
    addresses given, labelled by whether a part of the host name is one of
    ``rejected_words``.  Without a rejected example everything else is allowed,
    and an address with neither host nor path is allowed as well.
    """
    tables = staging(pages.sparkSession, "urls")
    label = F.exists(F.split("host", "[.-]"), lambda part: part.isin(*rejected_words))
    judged = with_rule(with_host_and_path(pages.select("page_id", "url")), rules).select(
        "page_id", "host", "path", "rule", "rule_verdict", label.alias("rejected"))
    addresses = judged.select("host", "path", "rejected").distinct()
    model = tables.stage(train(addresses), "model")
    ratios = tables.stage(likelihood_ratio(addresses, model).withColumn("rejected", label), "ratios")
    # The threshold keeps nearly all accepted examples and lies below no more than need be.
    at = ratios.agg(
        F.percentile_approx(F.when(~F.col("rejected"), F.col("ratio")), F.lit(FALSE_REJECTIONS), F.lit(10_000))
        .alias("accepted"), F.count_if("rejected").alias("n_rejected")).first()
    threshold = min(at.accepted or 0.0, 0.0) if at.n_rejected else float("-inf")
    method = F.when(F.col("ratio") < threshold, "block").otherwise("allow")
    return judged.join(ratios.drop("rejected"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", method).alias("verdict"), "ratio")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return judge(spark.read.parquet(f"{source_dir}/pages.parquet"))
