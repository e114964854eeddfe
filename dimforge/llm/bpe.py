"""Encoding and decoding with a table of distinct words.

Spark splits the texts into words.  Each task lists the distinct words of its
documents, has the tokenizer encode each once, and joins the ids back by the
words' positions.  Decoding joins ids to their pieces of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, text_of, words_of
from dimforge.llm.tokens import as_list, ids_by_position, read_tokenizer, tokenizer_path, word_ids

# Words that are encoded together at most, so that memory is bounded.
WORDS_AT_ONCE = 1 << 19


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds ``ids``, the whole text's ids as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and so never join two words.  Returns
    ``doc_id``, ``n_tokens`` and ``ids`` for each row, repeated ones too; a null
    or empty text has no ids.
    """
    schema = "doc_id long, n_tokens long, ids binary"

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer_json)
        for batch in batches:
            offsets = batch.column("words").offsets.to_numpy().astype(np.int64)
            part = (offsets[1:] - offsets[0]) // WORDS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                own = batch.slice(a, b - a)
                places = own.column("words").flatten().dictionary_encode()
                flat, upto = ids_by_position(
                    places.indices.to_numpy().astype(np.int64), offsets[a:b + 1] - offsets[a],
                    *table.table(as_list(places.dictionary)))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(np.diff(upto)),
                     pa.array([flat[x:y].tobytes() for x, y in zip(upto, upto[1:])], pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])

    words = docs.select(F.col("doc_id").cast("long"), words_of(text_of()).alias("words"))
    return words.mapInArrow(join_ids, schema)


def pieces_by_id(tokenizer_json: str) -> pa.Array:
    """The text of every id; its place is the id."""
    vocabulary = word_ids(tokenizer_json).tokenizer.get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pa.array(pieces)


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds ``text``: the pieces of the ids, with a space between them.

    That is what a tokenizer file without a decoder stands for; with one, the
    call fails.  No ids give an empty text.
    """
    if word_ids(tokenizer_json).tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_by_id(tokenizer_json)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                own = batch.slice(row, 256)
                ids = own.column("ids")
                ends = np.cumsum([0, *pc.binary_length(ids).to_pylist()]) // 4
                flat = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
                lists = pa.LargeListArray.from_arrays(
                    pa.array(ends, pa.int64()), pieces.take(pa.array(flat)).cast(pa.large_string()))
                text = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*own.columns, text], names=[*own.schema.names, "text"])

    return encoded.mapInArrow(join_pieces, f"{columns}, text string")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests stand for the ids and the decoded text."""
    tokenizer = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    decoded = decode(encode(documents(spark, source_dir), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
