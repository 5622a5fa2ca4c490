"""Packed sequences hold every token once, and few sequences are needed."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattwise.llm.packing import default_tokenizer, pack, pack_documents
from wattwise.llm.word_tokens import WordEncoder

ODD = ["", None, "It's <|endoftext|> l'été Ærø 12,345 don't!! $$$", "Σίσυφος ΣΑΣ 漢字かな x y\tz\r\n\x1c", "é ñ İI", "ª×÷µ ½ \x00",
       "a" * 9000, "word " * 9000, "'S 'LL x'd_y \u0085 - -- ...", ".. ... , ,, a.. a... 's. x. X, 1. 1.. <|. ."]


def least_bins(sizes, length):
    """A bound that no packing can beat: pieces over half a bin, and what cannot lie beside them."""
    bound = 0
    for k in range(length // 2 + 1):
        alone, half = sizes > length - k, (sizes > length / 2) & (sizes <= length - k)
        rest = sizes[(sizes >= k) & (sizes <= length / 2)].sum() - (half.sum() * length - sizes[half].sum())
        bound = max(bound, int(alone.sum() + half.sum() + max(0, -(-rest // length))))
    return bound


@pytest.mark.parametrize("seed", range(4))
def test_pack_fills_bins(seed):
    sizes = np.random.default_rng(seed).integers(1, [60, 100, 40, 101][seed], 700)
    bins = pack(sizes, 100)
    fill = np.bincount(bins, sizes)
    assert fill.max() <= 100
    assert (fill > 0).sum() <= least_bins(sizes, 100) * 1.01 + 1


def test_word_encoder_equals_tokenizer(spark, small_root):
    with open(default_tokenizer(), encoding="utf-8") as f:
        words = WordEncoder(f.read(), most_words=500)
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(small_root, "documents.parquet")).collect()]
    for text in texts:
        whole = words.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole


def test_every_token_is_packed_once(spark):
    texts = ODD * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 piece", "2 length")
    rows = pack_documents(docs, default_tokenizer(), length=512).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == len(texts)
    for i, parts in by_doc.items():
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1], "<u4")
        parts.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in parts] == [
            (k, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes())) for k, at in enumerate(range(0, len(ids), 512))]
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 512) * 1.01 + 1
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_large_ids_beside_missing_ones(spark):
    large = (1 << 60) + 1
    docs = spark.createDataFrame([(large, "one"), (None, "two"), (large + 2, "")], "doc_id long, text string")
    assert {r.doc_id for r in pack_documents(docs, default_tokenizer()).collect()} == {large, None, large + 2}


def test_sequences_follow_the_order_of_documents(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 90)) for i in range(1000)], "doc_id long, text string").repartition(7)
    rows = pack_documents(docs, default_tokenizer(), length=256, place=F.col("doc_id"), group_docs=50).collect()
    assert len({r.doc_id for r in rows}) == 1000
    groups = [r.doc_id // 50 for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert groups == sorted(groups)
