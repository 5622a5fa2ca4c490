"""Numpy helpers for text that arrives in Arrow batches.

Texts are worked on as the contiguous UTF-8 bytes Arrow already holds, in
slices of a few megabytes, so a task needs the same memory whatever the
batch size; only a single text larger than a slice makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        grown = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``limit`` bytes of
    text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more
    entry closes the last).  A null text has no bytes."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def prefix_hash(raw: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` takes the hash of any span from them."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers(_BASE, len(raw)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in [start, end); equal bytes give equal hashes at any place."""
    return mix((sums[end] - sums[start]) * powers(_UNBASE, len(sums))[start])


def words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: runs without ASCII white
    space, which never cross texts."""
    solid = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(solid & (edge[:-1] | np.concatenate(([True], ~solid[:-1]))))
    end = np.flatnonzero(solid & (edge[1:] | np.concatenate((~solid[1:], [True])))) + 1
    return start, end, np.searchsorted(at, start, side="right") - 1


def shingles(raw: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words.  A text with fewer
    words has one shingle of all its words; a text without words has none."""
    start, end, text = words(raw, at)
    if not len(start):
        return np.zeros(0, np.uint64), text
    one = span_hash(prefix_hash(raw), start, end)
    n = np.bincount(text, minlength=len(at) - 1)
    first = np.concatenate(([0], np.cumsum(n)[:-1]))
    left = n[text] - (np.arange(len(text)) - first[text])  # words from here to the text's end
    full = (left >= size) | ((left == n[text]) & (left < size))
    total, head = np.zeros(len(one), np.uint64), np.flatnonzero(full)
    total = np.zeros(len(head), np.uint64)
    for k in range(size):
        here = np.minimum(head + k, len(one) - 1)
        total = np.where(left[head] > k, mix(total * np.uint64(3) + one[here]), total)
    return total, text[head]
