"""Language-model scores by a probabilistic suffix tree, beside a word-count baseline.

The tree predicts each byte of a text from the longest of its contexts that the
tree holds.  A context is held when it makes up at least a given share of the
corpus and its next byte is distributed differently enough from what the
context without its first byte tells.  The share bounds the tree: no length has
more contexts than its inverse, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, staging, text_of, words_of

DEPTH = 5
MIN_SHARE = 1e-5
# Nats by which a context must shorten the code of what follows it, over the corpus.
MIN_GAIN = 20.0
# Weight of the shorter context's prediction, in bytes seen.
SMOOTHING = 2.0
# The most frequent words, whose counts every task gets; others are joined.
FREQUENT_WORDS = 1 << 17
END = b"\n"  # No word holds it: it ends each text, and fills the contexts before it.
WORDS_AT_ONCE = 1 << 20


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in parts of a bounded number of words, with the ends of their documents."""
    for batch in batches:
        ends = batch.column("words").offsets.to_numpy().astype(np.int64)
        part = (ends[1:] - ends[0]) // WORDS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a), ends[a:b + 1] - ends[a]


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it in one number, and where each text's first one stands."""
    space, pad = pa.scalar(" ", pa.large_string()), END * DEPTH
    texts = pc.binary_join(words.cast(pa.large_list(pa.large_string())), space)
    joined = pc.binary_join_element_wise(
        pa.scalar(pad.decode(), pa.large_string()), pc.ascii_lower(texts),
        pa.scalar(END.decode(), pa.large_string()), pa.scalar("", pa.large_string()))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        grams <<= 8
        grams |= data[i:len(data) - DEPTH + i]
    inside = np.ones(len(grams), bool)  # not those that end in the next text's filling
    for i in range(1, DEPTH + 1):
        inside[ends[1:-1] - i] = False
    return grams[inside], ends[:-1] - DEPTH * np.arange(len(joined))


def count(training: DataFrame) -> DataFrame:
    """How often each word and each byte with its context occur: ``word`` or ``gram``, and ``n``."""
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _parts(batches):
            words = part.column("words").flatten().dictionary_encode()
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            codes, grams = pd.factorize(_grams(part.column("words"))[0])
            for word, gram, times in (
                    (pc.ascii_lower(words.dictionary), pa.nulls(len(n), pa.int64()), n),
                    (pa.nulls(len(grams), pa.string()), pa.array(grams), np.bincount(codes))):
                yield pa.RecordBatch.from_arrays(
                    [word, gram, pa.array(times, pa.int64())], names=["word", "gram", "n"])

    return training.select("words").mapInArrow(count_batches, "word string, gram long, n long").groupBy(
        "word", "gram").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """For each context length: the contexts held, how often they occur, and what follows them."""

    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    grams: list[np.ndarray]
    counts: list[np.ndarray]

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each gram's last byte after the longest held suffix of those before it."""
        p = np.full(len(grams), 1 / 256)
        for length, (contexts, totals, known, counts) in enumerate(
                zip(self.contexts, self.totals, self.grams, self.counts)):
            own = grams & ((1 << 8 * (length + 1)) - 1)
            held, at = _find(contexts, own >> 8)
            seen, place = _find(known, own)
            n = np.where(seen, counts[place], 0) if len(counts) else np.zeros(len(grams))
            p[held] = (n[held] + SMOOTHING * p[held]) / (totals[at[held]] + SMOOTHING)
        return p


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(values):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return values[at] == wanted, at


def grow_tree(counts: DataFrame) -> SuffixTree:
    """Builds the tree from ``gram`` and ``n``, counted over the whole corpus.

    Spark sums the counts for every context length and drops contexts below
    ``MIN_SHARE``; only the rest, whose number that share bounds, is brought to
    the driver.
    """
    mask = F.expr("shiftleft(1L, 8 * (length + 1)) - 1")
    lengths = F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))
    by_length = counts.select("gram", "n", lengths.alias("length")).groupBy(
        "length", F.col("gram").bitwiseAND(mask).alias("gram")).agg(F.sum("n").alias("n"))
    context = F.shiftright("gram", 8)
    totals = by_length.groupBy("length", context.alias("context")).agg(F.sum("n").alias("total"))
    size = counts.agg(F.sum("n")).first()[0] or 0
    common = totals.filter(F.col("total") >= MIN_SHARE * size)
    rows = by_length.withColumn("context", context).join(common, ["length", "context"]).select(
        "length", "context", "gram", "n", "total").toPandas().sort_values(["length", "gram"])
    levels = [rows[rows.length == k] for k in range(DEPTH + 1)]
    held = [np.unique(levels[0].context.to_numpy())]
    for k in range(1, DEPTH + 1):
        own, shorter = levels[k], levels[k - 1]
        _, at = _find(shorter.gram.to_numpy(), own.gram.to_numpy() & ((1 << 8 * k) - 1))
        expected = shorter.n.to_numpy()[at] / shorter.total.to_numpy()[at] if len(own) else np.array([])
        gain = own.n * np.log(own.n / own.total / expected)
        gains = gain.groupby(own.context).sum()
        held.append(gains.index[gains >= MIN_GAIN].to_numpy(np.int64))
    for k in range(DEPTH, 1, -1):  # every suffix of a held context is held too
        held[k - 1] = np.union1d(held[k - 1], held[k] & ((1 << 8 * (k - 1)) - 1))
    tree = SuffixTree([], [], [], [])
    for level, contexts in zip(levels, held):
        kept = level[level.context.isin(contexts)]
        heads = kept.drop_duplicates("context").sort_values("context")
        tree.contexts.append(heads.context.to_numpy(np.int64))
        tree.totals.append(heads.total.to_numpy(np.float64))
        tree.grams.append(kept.gram.to_numpy(np.int64))
        tree.counts.append(kept.n.to_numpy(np.float64))
    return tree


SCORES = ("row_id long, doc_id long, held_out boolean, n_tokens long, n_known long, counted double, "
          "score double, word string, times long")


def _score(docs: DataFrame, tree: SuffixTree, frequent: pa.Table) -> DataFrame:
    """A row per document, and one for each of its words that is not frequent."""
    model = docs.sparkSession.sparkContext.broadcast((tree, frequent))
    schema = pa.schema([
        ("row_id", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
        ("n_known", pa.int64()), ("counted", pa.float64()), ("score", pa.float64()), ("word", pa.string()),
        ("times", pa.int64())])

    def rows(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        n = len(columns["row_id"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), np.ndarray)
             else columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, frequent = model.value
        known_words = frequent.column("word").combine_chunks()
        known_counts = frequent.column("n").to_numpy()
        next_row = TaskContext.get().partitionId() << 36
        for part, ends in _parts(batches):
            n_docs = part.num_rows
            row_ids = np.arange(next_row, next_row + n_docs)
            next_row += n_docs
            grams, starts = _grams(part.column("words"))
            codes, distinct = pd.factorize(grams)
            score = np.add.reduceat(np.log10(tree.probability(distinct))[codes], starts)
            words = part.column("words").flatten().dictionary_encode()
            lower = pc.ascii_lower(words.dictionary)
            at = pc.fill_null(pc.index_in(lower, known_words), -1).to_numpy()
            counts = np.where(at >= 0, known_counts[at], 0) if len(known_counts) else np.zeros(len(at))
            places = words.indices.to_numpy()
            found = np.concatenate([[0], np.cumsum(at[places] >= 0)])
            logs = np.concatenate([[0], np.cumsum(np.log10(counts + 1.0)[places])])
            yield rows(row_id=row_ids, doc_id=part.column("doc_id"), held_out=part.column("held_out"),
                       n_tokens=np.diff(ends) + 1, n_known=np.diff(found[ends]),
                       counted=np.diff(logs[ends]), score=score)
            rare = np.flatnonzero(at[places] < 0)
            owner = np.searchsorted(ends, rare, side="right") - 1
            pairs, times = np.unique(owner * max(1, len(lower)) + places[rare], return_counts=True)
            yield rows(row_id=row_ids[pairs // max(1, len(lower))],
                       word=lower.take(pa.array(pairs % max(1, len(lower)))), times=times)

    return docs.select("doc_id", "held_out", "words").mapInArrow(score_batches, SCORES)


def score(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probability of every whole text by the suffix tree and by word counts.

    ``held_out`` is a condition; both models learn from all rows for which it
    is not true.  A-Z count as lower case.  A text's tokens are its words and
    an end; null counts as empty and has the end alone.  The word counts give
    each token one more than it has and one token unseen.  Repeated rows are
    learned from and scored each.
    """
    tables = staging(docs.sparkSession, "language-model")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        words_of(text_of()).alias("words"))
    training = texts.filter(~F.col("held_out"))
    counts = tables.stage(count(training), "counts")
    vocabulary = counts.filter("word is not null").select("word", "n")
    tree = grow_tree(counts.filter("gram is not null").select("gram", "n"))
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    sums = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n_ends = docs.filter(~F.coalesce(held_out, F.lit(False))).count()
    train_tokens, distinct = sums.n + n_ends, sums.v + (n_ends > 0)
    scored = tables.stage(_score(texts, tree, frequent), "scores")
    rare = scored.filter("word is not null").join(vocabulary, "word").groupBy("row_id").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_counted"))
    none = F.lit(0)
    return scored.filter("n_tokens is not null").join(rare, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none) + int(n_ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.coalesce("more_counted", none) + float(np.log10(n_ends + 1))
         - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        "score")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by checksum of its id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(documents(spark, source_dir), held_out)
