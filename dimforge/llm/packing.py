"""Packing of token sequences by exchanges between underfull bins.

Documents are cut only where they are longer than a sequence.  The pieces are
spread over groups of bounded size; in each group a best-fit start is improved
by moving and exchanging pieces, always so that the sum of squared fills grows,
until no more bins fall empty.  What the groups leave in their emptiest bins is
packed together in further rounds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, staging
from dimforge.llm.tokens import (
    byte_level_ids, encode_byte_level, read_tokenizer, slices, tokenizer_path,
)

CAPACITY = 1024
END_ID = 2
GROUP_SIZE = 16_384
# The search looks at so many of the emptiest bins in a pass, and gives up after
# so many passes in which no bin fell empty.
SOURCES = 64
PATIENCE = 8
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, capacity: int = CAPACITY,
        with_ids: bool = False) -> DataFrame:
    """The pieces of each document: all as long as a sequence but the first.

    Every document has at least one piece, an empty or null text that of its
    end id.  Rows with the same id are cut one by one.  ``with_ids`` adds the
    ids themselves, little-endian unsigned 32-bit integers.
    """
    schema = PIECES + (", ids binary" if with_ids else "")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_level_ids(tokenizer_json)
        for part in (p for b in batches for p in slices(b, "text", 2 << 20)):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                   encode_byte_level(table, part.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for k, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if k else 0
                    own = ids[start:end].tobytes()
                    rows.append((doc_id, k, start, end - start, zlib.crc32(own), own)[:5 + with_ids])
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                names=[x.split()[0] for x in schema.split(", ")])
        # The Python worker stays for later tasks, also of other kinds.
        pa.default_memory_pool().release_unused()

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def pack_group(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each length, by best fit and then by exchanges."""
    bins: list[list[int]] = []
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = some >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = with_room[r].pop()
            if not with_room[r]:
                some &= ~(1 << r)
            bins[b].append(i)
        else:
            r, b = capacity, len(bins)
            bins.append([i])
            room.append(0)
        room[b] = r - size
        if room[b]:
            with_room[room[b]].append(b)
            some |= 1 << room[b]
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    if len(bins) > least:
        _exchange(lengths, bins, room, least)
    of = np.empty(len(lengths), np.int64)
    for number, items in enumerate(x for x in bins if x):
        of[items] = number
    return of


def _exchange(lengths: np.ndarray, bins: list[list[int]], room: list[int], least: int) -> None:
    """Empties bins in place, the emptiest first.

    A piece leaves its bin for another's room, or for the place of one or two
    smaller pieces there, which come back in exchange.  The receiving bin is
    always the fuller one afterwards, so the squared fills grow with each step
    and the search ends.
    """
    fill = np.array([int(lengths[x].sum()) for x in bins])
    free = np.array(room)
    left = len(bins)

    # Offers: what a bin has room for once it gives up none, one or two pieces. Pieces of equal
    # length are alike, and few different lengths fit into a bin, however many pieces do.
    def offers(b: int) -> list[tuple[int, tuple[int, ...]]]:
        seen = Counter()
        own = []  # up to two pieces of each length
        for x in bins[b]:
            seen[int(lengths[x])] += 1
            if seen[int(lengths[x])] <= 2:
                own.append(x)
        alike = {(int(lengths[x]),): (x,) for x in own}
        alike.update({tuple(sorted((int(lengths[x]), int(lengths[y])))): (x, y)
                      for k, x in enumerate(own) for y in own[:k]})
        return [(0, ()), *((sum(sizes), pieces) for sizes, pieces in alike.items())]

    open_bins = [b for b in np.argsort(fill, kind="stable").tolist() if free[b]]
    given = {b: offers(b) for b in open_bins}
    out = np.array([g for b in open_bins for g, _ in given[b]])
    owner = np.array([b for b in open_bins for _ in given[b]])
    which = np.array([k for b in open_bins for k in range(len(given[b]))])
    alive = np.ones(len(out), bool)

    def renew(b: int) -> None:
        nonlocal out, owner, which, alive
        alive[owner == b] = False
        given[b] = offers(b) if bins[b] and free[b] else []
        if given[b]:
            out = np.append(out, [g for g, _ in given[b]])
            owner = np.append(owner, np.full(len(given[b]), b))
            which = np.append(which, np.arange(len(given[b])))
            alive = np.append(alive, np.ones(len(given[b]), bool))
        if len(alive) > 4096 and alive.mean() < 0.5:
            out, owner, which, alive = out[alive], owner[alive], which[alive], alive[alive]

    def improve(source: int) -> bool:
        """Moves one piece of a bin to where it fits best, if that makes a fuller bin fuller."""
        for size, i in sorted({int(lengths[x]): x for x in bins[source]}.items(), reverse=True):
            spare = free[owner] + out - size
            at = np.flatnonzero(alive & (owner != source) & (out < size) & (spare >= 0) & (
                fill[owner] + size - out > fill[source]))
            if not len(at):
                continue
            # The tightest fit, and of those the one that gives back least.
            at = at[np.lexsort((out[at], spare[at]))[0]]
            b = int(owner[at])
            back, change = given[b][int(which[at])][1], size - int(out[at])
            bins[source] = [x for x in bins[source] if x != i] + list(back)
            bins[b] = [x for x in bins[b] if x not in back] + [i]
            fill[b] += change
            free[b] -= change
            fill[source] -= change
            free[source] += change
            renew(b)
            return True
        return False

    idle = 0  # passes since a bin last fell empty
    while idle < PATIENCE:
        changed, before = False, left
        for source in sorted((b for b in open_bins if bins[b] and free[b]), key=fill.__getitem__)[:SOURCES]:
            while bins[source] and improve(source):
                changed = True
            renew(source)
            left -= not bins[source]
            if left <= least:
                return
        if not changed:
            return
        idle = 0 if left < before else idle + 1


def _group_packer(capacity: int, level: int, last: bool):
    """Packs the rows of one group and marks those of its emptiest bin for another round."""
    def pack_rows(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="group")
        lengths = rows["length"].to_numpy(np.int64)
        number = pack_group(lengths, capacity)
        order = np.argsort(number, kind="stable")
        rows, lengths, number = rows.iloc[order].reset_index(drop=True), lengths[order], number[order]
        before = np.cumsum(lengths) - lengths
        heads = np.flatnonzero(np.diff(number, prepend=-1))
        total = np.bincount(number, weights=lengths)
        rows["sequence_id"] = (level << 56) + (int(key[0]) << 24) + number
        rows["offset"] = before - before[heads][number]
        rows["again"] = (number == total.argmin()) & (total.min() < capacity) & (not last)
        return rows

    return pack_rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP_SIZE) -> DataFrame:
    """Adds ``sequence_id`` and the gapless ``offset`` of each piece in its sequence.

    ``pieces`` is read once a round and needs the column ``length``, from 1 to
    ``capacity``; it should be a stored table.  A group holds about
    ``group_size`` pieces whatever the input's size, and repeated rows are
    packed one by one.
    """
    tables = staging(pieces.sparkSession, "packing")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema = f"{columns}, sequence_id long, offset long, again boolean"
    packed, todo, level = [], pieces, 0
    while True:
        n_groups = -(-todo.count() // group_size) or 1
        spread = todo.withColumn("group", F.pmod(F.xxhash64(*todo.columns), F.lit(n_groups)))
        result = tables.stage(
            spread.groupBy("group").applyInPandas(
                _group_packer(capacity, level, last=n_groups == 1), schema), f"round-{level}")
        packed.append(result.filter(~F.col("again")).drop("again"))
        if n_groups == 1:
            break
        todo = result.filter("again").select(*pieces.columns)
        level += 1
    whole = packed[0]
    for part in packed[1:]:
        whole = whole.unionByName(part)
    return whole


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    tables = staging(docs.sparkSession, "pieces")
    return pack(tables.stage(cut(docs, tokenizer_json), "pieces"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    tokenizer = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return pack_documents(documents(spark, source_dir), tokenizer)
