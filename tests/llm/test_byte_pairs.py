"""Ids and texts against the tokenizers library with the same vocabulary."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from wattwise.llm.byte_pairs import BytePairs, _read, decode_ids, encode_texts, run_byte_pairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    return BytePairs(_read(VOCABULARY)), Tokenizer.from_file(VOCABULARY)


def same(both, text):
    [ids] = both[0].encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == both[1].encode(text, add_special_tokens=False).ids
    assert both[0].decode(ids) == text


@settings(max_examples=400, deadline=None)
@given(st.text() | st.text(st.sampled_from("ethaoin  \n'sd.1é")) | st.lists(st.sampled_from([" ", "<|endoftext|>", "the", "aaaa", " ", "ʼn"])).map("".join))
def test_same_ids(both, text):
    same(both, text)


def test_every_character(both):
    """Also those that only newer versions of Unicode count as letters."""
    chars = [chr(c) for c in range(0x34000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(chars), 5000):
        same(both, "".join(f"a{c}1" for c in chars[i : i + 5000]))


def test_texts_without_words(both):
    for text in (" " * 300_000 + "x", "ab" * 100_000, "\n" * 5000):
        same(both, text)


def test_bytes_that_are_no_text(both):
    ids = [i for i, piece in both[0].pieces.items() if any(b > 127 for b in piece)][:300]
    assert both[0].decode(np.array(ids, "<u4").tobytes()) == both[1].decode(ids, skip_special_tokens=False)


def test_frames(spark, small_root):
    rows = [(1, None, "a"), (1, "", None), (None, "once more", "b")]
    encoded = encode_texts(spark.createDataFrame(rows, "value long, text string, made string"), VOCABULARY)
    assert encoded.columns == ["value", "made", "ids"]
    assert [tuple(r) for r in decode_ids(encoded, VOCABULARY).collect()] == [(1, "a", ""), (1, None, ""), (None, "b", "once more")]
    assert encode_texts(spark.createDataFrame([], "text string, id long"), VOCABULARY).count() == 0
    whole = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_root, "documents.parquet")).collect()}
    assert {r.doc_id: r.n_tokens for r in run_byte_pairs(spark, small_root).collect()} == {
        k: len(whole.encode(t or "", add_special_tokens=False).ids) for k, t in texts.items()}
