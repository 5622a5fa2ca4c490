"""Loops against a comparison of all words at every distance."""

import numpy as np
from hypothesis import given, settings, strategies as st

from wattwise.llm.word_loops import find_loops, strongest, word_loops


def plainly(words, least_words, least_periods):
    spans = {}
    for q in range(1, len(words) // least_periods + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(least_words, least_periods * q):
                spans.setdefault((start, i - start), q)
            i += 1
    return sorted((s, length, q) for (s, length), q in spans.items())


PIECES = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=20), st.integers(1, 6)), max_size=8)


@settings(max_examples=300, deadline=None)
@given(PIECES, st.integers(1, 4), st.sampled_from([(24, 3), (3, 3), (10, 4)]))
def test_same_loops_as_a_plain_search(pieces, times, least):
    words = [w for piece, n in pieces for w in piece * n] * times
    found = [tuple(r) for r in find_loops(np.array(words, np.int64), *least).tolist()] if words else []
    assert found == plainly(words, *least)


def test_texts(spark):
    song = "la " * 30 + "end"
    rows = [(1, None, "a"), (2, "", "b"), (3, song, "c"), (4, song, "c"), (5, "x\x0by y " * 8 + "z é " * 12, "d"), (None, "one\ttwo  three\n", "e")]
    df = word_loops(spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1)).withColumn("best", strongest("loops"))
    out = {r.row: r for r in df.collect()}
    assert (out["a"].n_words, out["a"].loops, out["a"].collapsed, out["a"].best) == (0, [], "", None)
    assert [tuple(x) for x in out["c"].loops] == [(0, 30, 1)] and out["c"].collapsed == "la end"
    assert out["d"].n_words == 40 and tuple(out["d"].best) == (16, 24, 2) and out["d"].collapsed == "x y y " * 8 + "z é"
    assert out["e"].collapsed == "one two three"
    assert word_loops(spark.createDataFrame([], "text string, doc_id long")).count() == 0


def test_long_text_of_one_word():
    assert find_loops(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]
