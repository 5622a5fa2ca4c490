"""Byte-level BPE: texts to token ids and back.

A word is merged step by step, always at its leftmost pair of lowest rank.  A
segment tree over the pairs keeps that pair at its root, and a merge changes
three of its leaves, so a word of n bytes takes n log n steps: a text without
any white space, or with nothing else, costs no more per byte than prose.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from wattwise.llm.buffers import text_slices
from wattwise.llm.frames import read_table

def _early(kind: str) -> str:
    """Characters of a kind (L: letters, N: numbers) on which all versions of Unicode agree."""
    return "".join(chr(c) for c in (*range(0x530), *range(0x2010, 0x2028)) if unicodedata.category(chr(c))[0] == kind)


_LETTERS, _NUMBERS, _SPACES = _early("L"), _early("N"), "\t-\r \x85\xa0"
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_LATER = re.compile("[^\0-\u052f\u2010-\u2027]")  # texts with other characters are split by the tokenizer's own rules
_SPLIT = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

_MOST_KEPT = 800_000  # words whose ids are remembered
_SHORT_WORD = 128  # bytes; shorter words are merged many at a time
_TREE_NUMBERS = 1 << 16
_LONG_WORD = 4096  # bytes; numbers of longer words are kept in compact arrays
_NONE = 2**63 - 1

#: How vocabulary files write bytes: printable ones as themselves, the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in set(_PRINTABLE)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


def _bytes_of(shown: str) -> bytes:
    return bytes(_BYTE_OF[c] for c in shown) if all(c in _BYTE_OF for c in shown) else shown.encode()


class BytePairs:
    """Encoder and decoder for the content of a vocabulary file (JSON)."""

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        ids = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if parsed["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parsed["added_tokens"]):
            raise ValueError("normalizers and added tokens that take in their surroundings are not supported")
        longest_first = sorted(self.special, key=len, reverse=True)
        self._marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        self.pieces = {i: _bytes_of(shown) for shown, i in (ids | self.special).items()}
        self._byte_ids = {b: ids[shown] for shown, b in _BYTE_OF.items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in parsed["model"]["merges"]]
        self._ranks = {ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(pairs)}
        self._made = [ids[left + right] for left, right in pairs]
        self._pairs = np.array(sorted(self._ranks), np.int64)  # the same table for many pairs at once
        self._pair_ranks = np.array([self._ranks[pair] for pair in self._pairs.tolist()], np.int64)
        self._made_ids = np.array(self._made, np.int64)
        self._words: dict[str, bytes] = {}

    def _merge(self, word: str) -> bytes:
        """The ids of one word of any length."""
        parts = [self._byte_ids[b] for b in word.encode()]
        n, ranks, made = len(parts), self._ranks, self._made
        # tree[width + i]: rank of the pair that begins at i, times n, plus i; an inner node holds the least below it
        width = 1 << max(n - 1, 0).bit_length()
        tree = [_NONE] * width
        tree += [ranks[pair] * n + i if (pair := a << 32 | b) in ranks else _NONE for i, (a, b) in enumerate(pairwise(parts))]
        tree += [_NONE] * (2 * width - len(tree))
        for i in range(width - 1, 0, -1):
            one, two = tree[2 * i], tree[2 * i + 1]
            tree[i] = one if one < two else two
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        if n > _LONG_WORD:
            parts, tree, after, before = (array("q", numbers) for numbers in (parts, tree, after, before))
        while (least := tree[1]) != _NONE:
            rank, i = divmod(least, n)
            gone, left = after[i], before[i]
            right = after[i] = after[gone]
            parts[i], parts[gone] = made[rank], -1
            changed = [(gone, _NONE), (i, _NONE)]
            if right < n:
                before[right] = i
                if (pair := parts[i] << 32 | parts[right]) in ranks:
                    changed[1] = i, ranks[pair] * n + i
            if left >= 0:
                pair = parts[left] << 32 | parts[i]
                changed.append((left, ranks[pair] * n + left if pair in ranks else _NONE))
            for at, value in changed:
                at += width
                while tree[at] != value:
                    tree[at] = value
                    if at == 1:
                        break
                    if tree[at ^ 1] < value:
                        value = tree[at ^ 1]
                    at >>= 1
        ids = [p for p in parts if p >= 0]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (right >= 0), self._pair_ranks[at], -1)

    def _merge_many(self, words: list[bytes], width: int) -> list[bytes]:
        """The ids of many words of at most ``width`` bytes (a power of two).

        The same merges as in ``_merge``, one in every word at a time: each row
        of ``tree`` is a word's segment tree.  The last column of the other
        tables stands for what lies beyond a word's ends.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), width + 1), -1)
        within = np.arange(width + 1) < lengths[:, None]
        byte_ids = np.array([self._byte_ids[b] for b in range(256)])
        parts[within] = byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(np.arange(1, width + 2) < lengths[:, None], np.arange(1, width + 2), width)
        before = np.tile(np.arange(-1, width), (len(words), 1))
        tree = np.full((len(words), 2 * width), _NONE)
        ranks = self._ranks_of(parts[:, :-1], parts[:, 1:])
        tree[:, width:] = np.where(ranks >= 0, ranks * width + np.arange(width), _NONE)
        for i in range(width - 1, 0, -1):
            tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
        row = np.arange(len(words))
        while len(row := row[tree[row, 1] != _NONE]):
            rank, i = np.divmod(tree[row, 1], width)
            gone, left = after[row, i], before[row, i]
            right = after[row, gone]
            parts[row, i], parts[row, gone] = self._made_ids[rank], -1
            after[row, i], before[row, right] = right, i
            new, old = self._ranks_of(parts[row, i], parts[row, right]), self._ranks_of(parts[row, left], parts[row, i])
            old[left < 0] = -1
            for at, found in ((gone, -1), (i, new), (np.where(left < 0, gone, left), old)):
                tree[row, width + at] = np.where(found < 0, _NONE, found * width + at)
            for at in (gone, i, np.maximum(left, 0)):
                at = at + width
                while at[0] > 1:
                    at = at >> 1
                    tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])
        ids = parts[parts >= 0].astype("<u4").tobytes()
        ends = np.cumsum((parts >= 0).sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Work out the ids of words not met before."""
        sized: dict[int, list[str]] = {}
        for word in words:
            sized.setdefault((4 * len(word) - 1).bit_length(), []).append(word)  # a character has up to four bytes
        for bits, alike in sized.items():
            if 1 << bits > _SHORT_WORD:
                self._words.update((word, self._merge(word)) for word in alike)
            else:
                coded = [word.encode() for word in alike]
                width = 1 << (max(map(len, coded)) - 1).bit_length()
                rows = _TREE_NUMBERS // width  # few enough for their trees to stay in the processor's cache
                for i in range(0, len(alike), rows):
                    self._words.update(zip(alike[i : i + rows], self._merge_many(coded[i : i + rows], width), strict=True))

    def _split(self, text: str) -> list[str]:
        """Special tokens, and the words between them."""
        if self._marks and self._marks.search(text):
            return [w for part in self._marks.split(text) for w in ([part] if part in self.special else self._split(part))]
        return [text[a:b] for _, (a, b) in _SPLIT.pre_tokenize_str(text)] if _LATER.search(text) else _WORDS.findall(text)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit integers in a row."""
        if len(self._words) > _MOST_KEPT:
            self._words.clear()
        self._words.update((mark, i.to_bytes(4, "little")) for mark, i in self.special.items())
        split = [self._split(text) for text in texts]
        fresh = {word for word in set().union(*split) if word not in self._words}
        self._learn(fresh)
        coded = [b"".join(map(self._words.__getitem__, words)) for words in split]
        for word in fresh:
            if len(word) > _SHORT_WORD:
                del self._words[word]
        return coded

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_models: dict[str, BytePairs] = {}


def _model(vocabulary: str) -> BytePairs:
    if vocabulary not in _models:
        _models.clear()
        _models[vocabulary] = BytePairs(vocabulary)
    return _models[vocabulary]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _mapped(df: DataFrame, column: str, name: str, kind: str, convert: Callable[[list], list]) -> DataFrame:
    """Replace ``column`` with ``name``: what ``convert`` makes of its values, a few megabytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "value"):
            made = convert(batch.column("value").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(made, pa.binary() if kind == "binary" else pa.string())], ["row", "made"])

    rows = df.select(F.struct(*[c for c in df.columns if c not in (column, name)]).alias("row"), F.col(column).alias("value"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, made {kind}").select("row.*", F.col("made").alias(name))


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """Replace the text column with ``ids``: the token ids as little-endian unsigned 32-bit integers in a row.

    ``vocabulary`` is the path of a byte-level BPE vocabulary (JSON).  The
    strings of its special tokens become those tokens.  A null text has no ids.
    """
    content = _read(vocabulary)
    return _mapped(docs, text_column, "ids", "binary", lambda texts: _model(content).encode([text or "" for text in texts]))


def decode_ids(encoded: DataFrame, vocabulary: str, ids_column: str = "ids") -> DataFrame:
    """Replace the column of ids with ``text``.  Bytes that are no UTF-8 become replacement characters."""
    content = _read(vocabulary)
    return _mapped(encoded, ids_column, "text", "string", lambda rows: [_model(content).decode(ids or b"") for ids in rows])


def run_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of the ids and of the text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    summed = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(summed, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
