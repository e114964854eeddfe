"""Token ids on disk: frequency-ranked, in variable-length bytes.

The more frequent an id, the smaller its rank and the fewer bytes it takes.
Lengths stand apart from the data: one control byte holds the lengths of four
ranks, two bits each, so that a reader finds every value with table lookups
instead of testing each byte.

A token folder is a Parquet table, so that it commits whole and lives wherever
Spark writes.  Its rows are documents in ascending order of id:

- ``part``: number of the file in that order; ``doc_id``; ``n_tokens``
- ``control``: lengths less one, two bits each, the first in the lowest bits
- ``data``: the ranks, little-endian, without leading zero bytes

Beside it ``ranks`` lists the ids by falling frequency; the place is the rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import documents, staging
from dimforge.llm.tokens import (
    byte_level_ids, encode_byte_level, read_tokenizer, slices, tokenizer_path,
)

END_ID = 2
# Bytes that the four values behind each control byte take: one row per control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _places(lengths: np.ndarray) -> np.ndarray:
    """Where each rank's length stands when every document starts with a new control byte."""
    padded = -(-lengths // 4) * 4
    shift = (np.cumsum(padded) - padded) - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths)


def _split(data: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Consecutive values as bytes, so many for each document."""
    raw, ends = data.tobytes(), np.cumsum(lengths) * data.itemsize
    return [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def pack_ranks(ranks: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of documents whose ranks, below 2**32, follow each other."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    n_control = -(-lengths // 4)
    padded = np.zeros(n_control.sum() * 4, np.uint8)
    padded[_places(lengths)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    upto = np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])
    return _split(control, n_control), _split(data, np.diff(upto[np.cumsum([0, *lengths])]))


def unpack_ranks(control: bytes, data: bytes, lengths: np.ndarray) -> np.ndarray:
    """The ranks of consecutive documents back, by looking up each control byte's lengths."""
    n_bytes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[_places(lengths)]
    starts = np.cumsum(n_bytes) - n_bytes
    source = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = source[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(n_bytes > byte)
        ranks[longer] |= source[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def _batches(batches: Iterator[pa.RecordBatch], column: str, schema: pa.Schema, columns_of) -> Iterator[pa.RecordBatch]:
    """Applies a function that returns columns, a few megabytes of input at a time."""
    for part in (p for b in batches for p in slices(b, column)):
        yield pa.RecordBatch.from_arrays(
            [values if isinstance(values, pa.Array) else pa.array(values, field.type)
             for values, field in zip(columns_of(part), schema)], schema=schema)


def _joined(part: pa.RecordBatch, column: str) -> bytes:
    return b"".join(part.column(column).to_pylist())


def encode(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """Ids of each whole text and an end id: ``doc_id``, ``n_tokens``, ``ids``.

    Ids are two bytes each where the vocabulary allows it, else four.  A null
    text counts as empty and has its end id alone.
    """
    from tokenizers import Tokenizer

    kind = id_type(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    end = np.array(end_id, kind).tobytes()

    def columns(part: pa.RecordBatch) -> tuple:
        encoded = list(encode_byte_level(byte_level_ids(tokenizer_json), part.column("text")))
        return part.column("doc_id"), [len(ids) + 1 for ids in encoded], [
            ids.astype(kind).tobytes() + end for ids in encoded]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _batches(batches, "text", schema, columns), "doc_id long, n_tokens long, ids binary")


def id_type(n_ids: int) -> str:
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def ids_by_frequency(encoded: DataFrame, n_ids: int) -> np.ndarray:
    """All ids of the vocabulary, the most frequent first, ties by id.

    Each task counts its own ids, so no more than the vocabulary's size is
    shuffled per task and brought to the driver.
    """
    kind = id_type(n_ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, np.int64)
        for part in (p for b in batches for p in slices(b, "ids")):
            total += np.bincount(np.frombuffer(_joined(part, "ids"), kind), minlength=n_ids)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(n_ids, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
            F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return np.argsort(-counts, kind="stable")


def write(encoded: DataFrame, n_ids: int, folder: str) -> None:
    """Writes encoded documents, a stored table, into a new token folder.

    Null ids of documents come first; rows with equal ids stay side by side.
    """
    spark = encoded.sparkSession
    by_frequency = ids_by_frequency(encoded, n_ids)
    rank = np.empty(n_ids, np.uint32)
    rank[by_frequency] = np.arange(n_ids)
    kind = id_type(n_ids)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("control", pa.binary()), ("data", pa.binary())])

    def columns(part: pa.RecordBatch) -> tuple:
        ranks = rank[np.frombuffer(_joined(part, "ids"), kind)]
        return part.column("doc_id"), part.column("n_tokens"), *pack_ranks(
            ranks, part.column("n_tokens").to_numpy())

    # Sorted first: dealing out by ranges reads its input twice, and packing it once is enough.
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(lambda batches: _batches(batches, "ids", schema, columns),
                                "doc_id long, n_tokens long, control binary, data binary")
    packed.select(F.spark_partition_id().alias("part"), "*").write.parquet(f"{folder}/documents")
    spark.createDataFrame([(by_frequency.astype("<u4").tobytes(),)], "ids binary").coalesce(1).write.parquet(
        f"{folder}/ranks")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``part``, ``doc_id``, ``n_tokens`` and ``ids`` (unsigned 32-bit)."""
    by_frequency = np.frombuffer(spark.read.parquet(f"{folder}/ranks").first().ids, "<u4")
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def columns(part: pa.RecordBatch) -> tuple:
        lengths = part.column("n_tokens").to_numpy()
        ranks = unpack_ranks(_joined(part, "control"), _joined(part, "data"), lengths)
        return part.column("part"), part.column("doc_id"), lengths, _split(by_frequency[ranks], lengths)

    stored = spark.read.parquet(f"{folder}/documents")
    return stored.select("part", "doc_id", "n_tokens", "control", "data").mapInArrow(
        lambda batches: _batches(batches, "data", schema, columns),
        "part int, doc_id long, n_tokens long, ids binary")


def file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids stand before each file of a token folder: ``part``, ``before``."""
    files = spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("total"))
    return files.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))


def with_starts(ids: DataFrame, offsets: DataFrame) -> DataFrame:
    """Adds how many ids stand before each document; sums over documents stay within files."""
    within = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return ids.withColumn("upto", F.sum("n_tokens").over(within)).join(offsets, "part").withColumn(
        "start", F.col("before") + F.col("upto") - F.col("n_tokens")).drop("before", "upto")


def written_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the ids of all documents and reads them back, with each document's place."""
    from tokenizers import Tokenizer

    tokenizer = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    tables = staging(spark, "token-ids")
    encoded = tables.stage(encode(documents(spark, source_dir), tokenizer), "encoded")
    folder = f"{tables.root}/files"
    write(encoded, Tokenizer.from_str(tokenizer).get_vocab_size(), folder)
    checked = read(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(checked, file_offsets(spark, folder)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
