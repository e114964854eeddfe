"""Near duplicates by ordered minimum hashing and banded alignment.

A sketch takes the few five-word shingles of a text with the smallest hashes and
keeps them in the order in which they stand, so that equal sketches point to
texts that say the same things in the same order, not merely with the same
words.  Shingles are labelled by their occurrence, so repeats count too.  Texts
that share a sketch are compared with the first of them, by aligning their
shingles within a band, and with each other unless that made them one class; the
links found are joined into classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import documents, staging, text_of
from dimforge.llm.tokens import slices

SHINGLE = 5
SIMILARITY = 0.8
# Two texts that are 0.8 alike share a given sketch of 4 shingles with a chance
# of 0.4, so all 20 miss them once in 30,000 times.
SKETCHES = 20
IN_SKETCH = 4
# Bytes of text that are sketched together: the hashes of its shingles take many times as much memory.
BYTES_AT_ONCE = 1 << 20
# Parts in which the texts of one class that share a shingle meet those of others.
BLOCKS = 64
# How often texts are compared by chance before all that are still apart are.
TURNS = 2
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„’‘…"
_LAST = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, each to another one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _shingles(words: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's labelled shingles, where they end, and a fingerprint of each text.

    Case and outer punctuation of words don't count.  A text of fewer than five
    words has one shingle, of all it has; one without words has none.
    """
    distinct = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(distinct.dictionary), PUNCTUATION)
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False) if len(plain) else \
        np.zeros(0, np.uint64)
    of_word = hashes[distinct.indices.to_numpy()]
    n_words = np.diff(ends)
    place = np.arange(len(of_word)) - np.repeat(ends[:-1], n_words)
    filled = n_words > 0
    fingerprint = np.zeros((len(n_words), 2), np.uint64)
    for i, step in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
        if filled.any():
            fingerprint[filled, i] = np.add.reduceat(
                _mix(of_word + place.astype(np.uint64) * np.uint64(step)), ends[:-1][filled])
    after = np.concatenate([of_word, np.zeros(SHINGLE, np.uint64)])
    left = np.repeat(n_words, n_words) - place
    rolling = np.zeros(len(of_word), np.uint64)
    for i in range(SHINGLE):
        rolling = _mix(rolling + np.where(left > i, after[i:len(of_word) + i], np.uint64(i + 1)))
    own = rolling[(left >= SHINGLE) | (place == 0)]
    n = np.where(filled, np.maximum(n_words - SHINGLE + 1, 1), 0)
    upto = np.concatenate([[0], np.cumsum(n)])
    # Label repeats within a text: the second occurrence is another shingle than the first.
    keys = _mix(own + np.repeat(np.arange(len(n)), n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = pd.Series(keys).duplicated().to_numpy()
    if again.any():
        repeated = pd.Series(keys[again])
        own[again] = _mix(own[again] + repeated.groupby(repeated).cumcount().to_numpy().astype(np.uint64))
    return own, upto, fingerprint


def _sketches(shingles: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """``SKETCHES`` keys for each text that has a shingle."""
    n = np.diff(upto)
    keys = np.empty((len(n), SKETCHES), np.uint64)
    long = n >= IN_SKETCH
    for t in np.flatnonzero(~long):
        keys[t] = np.bitwise_xor.reduce(_mix(shingles[upto[t]:upto[t + 1]] + np.arange(n[t]).astype(np.uint64)))
    if not long.any():
        return keys
    own, n = shingles[np.repeat(long, n)], n[long]
    starts = np.cumsum(n) - n
    for k in range(SKETCHES):
        order = _mix(own ^ np.uint64((k + 1) * 0x632BE59BD9B4E019 % 2**64))
        rest = order
        for _ in range(IN_SKETCH - 1):
            least = np.minimum.reduceat(rest, starts)
            rest = np.where(rest > np.repeat(least, n), rest, _LAST)
        chosen = order <= np.repeat(np.minimum.reduceat(rest, starts), n)
        # Positions ascend, so each row holds a text's chosen shingles in its own order.
        taken = order[chosen].reshape(-1, IN_SKETCH)
        key = np.zeros(len(taken), np.uint64)
        for i in range(IN_SKETCH):
            key = _mix(key + taken[:, i])
        keys[long, k] = key
    return keys


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and how many there are up to each text's end, from 0 on."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    # White space at either end of a text leaves an empty part there.
    filled = pc.greater(pc.binary_length(words), 0)
    upto = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return words.filter(filled), upto[offsets - offsets[0]]


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``sketch`` for batches of ``doc_id`` and ``text``, made of a bounded part of them at a time."""
    for own in (part for batch in batches for part in slices(batch, "text", BYTES_AT_ONCE)):
        shingles, upto, mark = _shingles(*_words(own.column("text")))
        keys = np.zeros((own.num_rows, SKETCHES), np.uint64)
        some = np.diff(upto) > 0
        if some.any():
            keys[some] = _sketches(shingles, upto[np.append(some, True)] if some.all() else
                                   np.concatenate([upto[:-1][some], upto[-1:]]))
        short = (shingles >> np.uint64(32)).astype("<u4")
        yield pa.RecordBatch.from_arrays([
            own.column("doc_id"),
            pa.array([m.tobytes() for m in mark], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(own.num_rows + 1, dtype=np.int32) * SKETCHES),
                                     pa.array(keys.ravel().view(np.int64))),
            pa.array([short[x:y].tobytes() for x, y in zip(upto, upto[1:])], pa.binary()),
        ], names=["doc_id", "fingerprint", "sketches", "shingles"])


def sketch(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, a fingerprint of the word sequence, the sketches and the shingles of each text."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).mapInArrow(
        sketch_batches, f"doc_id {kind}, fingerprint binary, sketches array<long>, shingles binary")


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in the same order, as a share of all shingles of both texts.

    The alignment stays within a band as wide as texts can shift that are
    ``least`` alike; where they can't be, the result is only known to be lower.
    """
    common, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    if len(common) < least * (len(a) + len(b) - len(common)):
        return len(common) / max(1, len(a) + len(b) - len(common))
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    at_b = at_b[np.abs(at_a - at_b) <= (1 - least) * max(len(a), len(b)) + 1]
    if (np.diff(at_b) > 0).all():
        aligned = len(at_b)
    else:
        tails: list[int] = []  # the longest ascending run of places
        for x in at_b.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        aligned = len(tails)
    return aligned / (len(a) + len(b) - aligned)


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose texts are at least so much alike."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [aligned_similarity(np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4"),
                                        least) >= least
                     for x, y in zip(batch.column("of_a"), batch.column("of_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = with_a.join(texts.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(align, "a long, b long")


def with_first(rows: DataFrame, *bucket: str) -> DataFrame:
    """Adds the smallest node of each bucket as ``first``, for buckets of more than one."""
    firsts = rows.groupBy(*bucket).agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return rows.join(firsts.drop("n"), list(bucket)).filter(F.col("node") != F.col("first"))


def early_shingles(texts: DataFrame, least: float, tables) -> DataFrame:
    """The shingles by which each text can find those of other classes (``root``) that are ``least`` alike.

    Each text's shingles are put in one order, rarest first, without those that no
    other class has.  Two texts that are alike enough share a shingle so early that
    enough others can follow it in both: ``rest`` tells how many can, of ``n`` in all.
    """
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                own = batch.slice(row, 256)
                sets = [np.unique(np.frombuffer(x.as_buffer(), "<u4")) for x in own.column("shingles")]
                n = np.array([len(x) for x in sets])
                places = pa.array(np.repeat(np.arange(len(n)), n))
                yield pa.RecordBatch.from_arrays(
                    [own.column("node").take(places), own.column("root").take(places),
                     pa.array(np.repeat(n, n)), pa.array(np.concatenate(sets).astype(np.int64))],
                    names=["node", "root", "n", "shingle"])

    listed = tables.stage(texts.select("node", "root", "shingles").mapInArrow(
        list_shingles, "node long, root long, n long, shingle long"), "listed")
    shared = listed.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    ordered = listed.join(shared.select("shingle", "texts"), "shingle").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
    early = ordered.select("node", "n", F.size("shared").alias("n_shared"), F.posexplode(F.slice(
        "shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - F.ceil(F.col("n") * least - 1e-6) + 1).cast("int")
    )).alias("at", "one"))
    return tables.stage(early.select(
        "node", "n", F.col("one.shingle").alias("shingle"), (F.col("n_shared") - F.col("at")).alias("rest")), "early")


def can_be_alike(x, y, least: float) -> Column:
    """Whether enough shingles can be common to two texts from a given one on."""
    return F.least(x["rest"], y["rest"]) * (1 + least) >= (x["n"] + y["n"]) * least - 1e-6


def chance_pairs(early: DataFrame, root_of: DataFrame, least: float, turn: int) -> DataFrame:
    """Each text with those that follow it, in an order by chance, among those that share a shingle.

    Eight follow at the first turn and eight times as many at the next, when fewer
    texts are left apart.
    Most texts that belong together are alike to many of their kind, so they become
    one class after few comparisons.
    """
    texts = early.join(root_of, "node").withColumn("chance", F.xxhash64("node", "shingle", F.lit(turn)))
    texts = texts.withColumn("one", F.struct("node", "n", "rest", "root"))
    # A shingle that very many texts share is dealt over blocks.
    near = Window.partitionBy("shingle", F.pmod("chance", F.lit(BLOCKS))).orderBy("chance")
    met = texts.withColumn("others", F.array(*[F.lead("one", i + 1).over(near) for i in range(8 << 3 * turn)]))
    other = F.explode(F.filter("others", lambda x: (x["root"] != F.col("root")) & can_be_alike(F.col("one"), x, least)))
    return met.select("node", other.alias("other")).select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()


def candidates(early: DataFrame, root_of: DataFrame, least: float, tables) -> DataFrame:
    """All pairs ``a`` < ``b`` of different classes that can be ``least`` alike.

    Texts of one class meet others in blocks and never each other.
    """
    blocks = tables.stage(early.join(root_of, "node").groupBy(
        "shingle", "root", F.pmod("node", F.lit(BLOCKS)).alias("block")).agg(
        F.min("n").alias("n"), F.max("rest").alias("rest"),
        F.collect_list(F.struct("node", "n", "rest")).alias("texts")), "blocks")
    x, y = blocks.alias("x"), blocks.alias("y")
    ends = [{c: F.col(f"{side}.{c}") for c in ("n", "rest")} for side in "xy"]
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root"))
                 & can_be_alike(*ends, least))
    return met.select(F.explode(F.flatten(F.transform("x.texts", lambda one: F.transform(
        F.filter("y.texts", lambda other: can_be_alike(one, other, least)),
        lambda other: F.struct(F.least(one["node"], other["node"]).alias("a"),
                               F.greatest(one["node"], other["node"]).alias("b")))))).alias("pair")).select(
        "pair.*").distinct()


def components(edges: DataFrame, tables, label: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, directly or not.

    Each round links every node's neighbours to the smallest of them, so that
    chains halve and each class ends as a star.
    """
    def smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
        own = F.least(F.min("v"), F.col("u"))
        least = pairs.groupBy("u").agg(own.alias("root"))
        linked = pairs.join(least, "u")
        if larger_only:
            linked = linked.filter("v > u").select(F.col("v").alias("a"), F.col("root").alias("b"))
        else:
            linked = linked.select(F.col("v").alias("a"), F.col("root").alias("b")).unionByName(
                least.select(F.col("u").alias("a"), F.col("root").alias("b")))
        return linked.filter("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, before, level = edges, None, 0
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = smallest(both, larger_only=True)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        now = tables.stage(smallest(down, larger_only=False), f"links-{label}-{level}")
        after = state(now)
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, level = after, level + 1


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``class_size``, ``kept``.

    A class is what links of at least ``least`` similarity hold together;
    ``class_id`` is the id of the document that stays, the first of the class.
    Texts without a word (null, empty) are alike.  Ids may be null or repeat:
    rows are told apart inside, and exactly one of each class is ``kept``.

    Texts of the same words are one node, so copies cost a count.  Within a
    sketch all are compared with the first.  Where that leaves more than one
    class, every two texts of different classes are compared or ruled out.
    """
    tables, scratch = staging(docs.sparkSession, "near-dedup"), staging(docs.sparkSession, "near-dedup-scratch")
    rows = tables.stage(sketch(docs, id_col, text_col).select(
        F.monotonically_increasing_id().alias("row_id"), "*"), "sketches")
    same = rows.groupBy("fingerprint").agg(F.min("row_id").alias("node"), F.count("*").alias("copies"))
    same = tables.stage(same, "distinct")
    nodes = rows.join(same.select(F.col("node").alias("row_id")), "row_id", "left_semi")
    nodes = scratch.stage(nodes.filter(F.octet_length("shingles") > 0).select(
        F.col("row_id").alias("node"), "sketches"), "nodes")
    placed = nodes.select("node", F.posexplode("sketches").alias("k", "sketch"))
    members = scratch.stage(with_first(placed, "k", "sketch"), "members")
    pairs = members.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    involved = pairs.select(F.explode(F.array("a", "b")).alias("row_id")).distinct()
    texts = scratch.stage(rows.select("row_id", "shingles").join(involved, "row_id", "left_semi").select(
        F.col("row_id").alias("node"), "shingles"), "texts")
    links = scratch.stage(verified(pairs, texts, least), "alike")

    stars = components(links, scratch, "first")
    root_of = stars.select("node", "root")
    placed = members.join(root_of, "node", "left").join(
        root_of.select(F.col("node").alias("first"), F.col("root").alias("first_root")), "first", "left").withColumn(
        "apart", F.coalesce("root", "node") != F.coalesce("first_root", "first"))
    undecided = placed.filter("apart").select("k", "sketch").distinct()
    unsure = members.join(undecided, ["k", "sketch"], "left_semi").select(
        F.explode(F.array("first", "node")).alias("node")).distinct()
    unsure = unsure.join(root_of, "node", "left").withColumn("root", F.coalesce("root", "node"))
    early = early_shingles(texts.join(unsure, "node"), least, scratch)
    # Texts whose classes merge at these turns don't meet again when all others do.
    seen, roots, turn = pairs, stars, TURNS + 1 if early.isEmpty() else 0
    while turn <= TURNS:
        apart = unsure.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
        more = chance_pairs(early, apart, least, turn) if turn < TURNS else candidates(early, apart, least, scratch)
        more = scratch.stage(more.join(seen, ["a", "b"], "left_anti"), f"pairs-{turn}")
        found = scratch.stage(verified(more, texts, least), f"alike-{turn}")
        seen = seen.unionByName(more)
        if found.isEmpty():
            turn = max(turn + 1, TURNS)
        else:
            roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found),
                               scratch, f"turn-{turn}")
            turn += 1
    roots = tables.stage(roots, "roots")
    scratch.discard()
    classes = same.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = classes.groupBy("root").agg(F.sum("copies").alias("class_size"))
    ids = rows.select(F.col("row_id").alias("root"), F.col("doc_id").alias("class_id"))
    classes = classes.join(sizes.join(ids, "root"), "root").select("fingerprint", "root", "class_id", "class_size")
    return rows.select("row_id", "doc_id", "fingerprint").join(classes, "fingerprint").select(
        "doc_id", "class_id", "class_size", (F.col("row_id") == F.col("root")).alias("kept"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to."""
    return near_duplicate_classes(documents(spark, source_dir))
