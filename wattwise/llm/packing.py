"""Packing documents into training sequences of a fixed length.

Documents are tokenized where they lie; only lengths travel.  Random groups of
some thousand pieces are packed in parallel: best fit first, then a local
search that moves pieces out of the emptiest bin or exchanges them for smaller
ones elsewhere, one for one or two for one.  Every step raises the sum of
squared fills, until the bin is empty or nothing improves it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.buffers import text_slices
from wattwise.llm.frames import read_table
from wattwise.llm.word_tokens import encoder

LENGTH, END_ID = 4096, 1
_BIN_BITS = 28  # of a sequence's number, for its place in the group
GROUP_DOCS = 8192  # documents packed together; a group wastes about one sequence at most


def pack(sizes: np.ndarray, length: int) -> np.ndarray:
    """Bin number of each piece, for pieces of 1 to ``length`` tokens."""
    bins, room = _best_fit(sizes, length)
    least = -(-int(sizes.sum()) // length)
    used = int((room < length).sum())
    while used > least and _empty_one(sizes, bins, room, length):
        used -= 1
    return bins


def _best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    bins, room = np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0  # bit r: some bin has exactly r tokens of room
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fits := open_rooms >> size:
            left = size + (fits & -fits).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
        else:
            b, left = len(room), length
            room.append(length)
        bins[i], room[b] = b, left - size
        by_room[left - size].append(b)
        open_rooms |= 1 << (left - size)
    return bins, np.array(room, np.int64)


def _empty_one(sizes: np.ndarray, bins: np.ndarray, room: np.ndarray, length: int) -> bool:
    """Empty the emptiest bin by improving exchanges.  False: it can't be done."""
    b = int(np.argmax(np.where(room < length, room, -1)))
    while True:
        own = np.flatnonzero(bins == b)
        if not len(own):
            return True
        free = np.where((room < length) & (np.arange(len(room)) != b), room, -1)
        largest = own[np.argmax(sizes[own])]
        fits = np.where(free >= sizes[largest], free, length + 1)
        if fits.min() <= length:  # a move into the tightest bin with room
            out, back, to = [largest], None, int(np.argmin(fits))
        elif (found := _exchange(sizes, bins, free, own)) is not None:
            out, back = found
            to = int(bins[back])
        else:
            return False
        gain = int(sizes[out].sum()) - (int(sizes[back]) if back is not None else 0)
        bins[out] = to
        if back is not None:
            bins[back] = b
        room[to] -= gain
        room[b] += gain


def _exchange(sizes, bins, free, own):
    """One or two pieces of the bin, and the smallest piece elsewhere that they can replace."""
    spare = free[bins]
    single = [[i] for i in own[np.argsort(-sizes[own])]]
    double = [[own[i], own[i + 1]] for i in range(len(own) - 1)]
    best, gain = None, 0
    for out in single + double:
        total = int(sizes[out].sum())
        able = np.flatnonzero((spare >= 0) & (sizes < total) & (sizes + spare >= total))
        if len(able) and total - int(sizes[able].min()) > gain:
            back = int(able[np.argmin(sizes[able])])
            best, gain = (out, back), total - int(sizes[back])
    return best


def _pieces(vocabulary: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        encode = encoder(vocabulary).encode
        for batch in text_slices(batches):
            row, piece, size, crc = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    row.append(i), piece.append(k), size.append(len(part) // 4), crc.append(zlib.crc32(part))
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row, pa.int64())), batch.column("pack").take(pa.array(row, pa.int64())), pa.array(piece),
                pa.array(piece.astype(np.int64) * length), pa.array(size, pa.int64()), pa.array(crc, pa.int64()),
            ], ["id", "pack", "piece", "start", "length", "ids_crc32"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text", place: Column | None = None, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of the tokenizer's JSON file.  A document is the
    ids of its text (null: none) and ``end_id``.  Longer documents are cut into
    pieces of ``length``.  One row for each piece: the id, piece, start, length,
    ids_crc32, sequence_id, and offset, its place in the sequence.  Repeated
    rows and null ids are packed like any others.

    ``place`` gives documents an order, as whole numbers from 0.  Then only
    neighbours are packed together (``group_docs`` places at a time), and the
    sequences are numbered in that order.  Otherwise groups are random.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = f.read()
    if place is None:
        group = F.pmod(F.xxhash64(id_column, text_column), F.lit(max(1, -(-docs.count() // group_docs))))
    else:
        group = F.floor(place / group_docs)
    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), group.cast("long").alias("pack")).mapInArrow(
        _pieces(vocabulary, length, end_id), f"id {kind}, pack long, piece int, start long, length long, ids_crc32 long")

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("id", "piece", "ids_crc32")])
        sizes = rows["length"].to_numpy()
        bins = pack(sizes, length)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.concatenate(([True], np.diff(bins[order]) != 0))
        offset = np.empty_like(before)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return pa.table([*(rows[c] for c in ("id", "piece", "start", "length", "ids_crc32")), pa.array((rows["pack"][0].as_py() << _BIN_BITS) + bins), pa.array(offset)],
                        names=[id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.groupBy("pack").applyInArrow(
        fill, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())
