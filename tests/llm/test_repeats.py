"""Removed passages against a table of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from wattwise.llm import repeats
from wattwise.llm.repeats import maximal_repeats, remove_repeats, repeated_spans


def brute(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(gone)
    return out


def made_texts(seed):
    """Made-up texts with shared passages at many places, copies, and runs of one letter."""
    pick = random.Random(seed)
    text = lambda n: "".join(pick.choice("abcdé \n") for _ in range(n))
    parts = [text(pick.randrange(20, 260)) for _ in range(12)]
    texts = ["".join(pick.choice([pick.choice(parts), text(pick.randrange(60))]) for _ in range(pick.randrange(8))) for _ in range(150)]
    return texts + ["a" * 500, "b" * 99, "a" * 130, texts[3], texts[3], "", None]


@pytest.mark.parametrize("compared", [256, 1])
def test_spans_cover_what_repeats(spark, compared):
    texts = made_texts(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(5)
    want = brute([(t or "").encode() for t in texts], 100)
    got = [bytearray(len(w)) for w in want]
    for r in repeated_spans(docs, 100, 16, compared).collect():
        got[r.row][r.start : r.start + r["size"]] = b"\1" * r["size"]
    assert got == want


def test_what_is_kept(spark, small_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()]
    rows += [(rows[0][0], rows[1][1]), (None, rows[2][1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS spans")
    want = Counter()
    raw = [(t or "").encode() for _, t in rows]
    for (i, _), t, gone in zip(rows, raw, brute(raw, 400)):
        kept = bytes(c for c, g in zip(t, gone) if not g)
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        want[i, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r) for r in remove_repeats(docs).drop("kept").collect()) == want
    assert remove_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    texts = [(b"xxabcdXYZ", 4), (b"yyabcdXYQ", 4), (b"zzabcdXQQ", 4), (b"xzabQdXYZ", 4)]
    found = {(left, right, tuple(sorted(m))) for left, right, m in maximal_repeats(texts, 5)}
    assert found == {(2, 4, (0, 1)), (2, 3, (0, 1, 2))}


@pytest.mark.parametrize("compared, common", [(256, 10_000), (1, 2)])
def test_short_passages_that_documents_share(spark, monkeypatch, compared, common):
    """Made-up words; a passage of 51 words has fewer bytes than what is removed."""
    pick = random.Random(6)
    text = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    quote, line, parts = text(51), text(20), [text(pick.randrange(10, 90)) for _ in range(8)]
    texts = [text(30) + quote + text(9), quote, text(70) + quote[:50] + text(3), line * 6, text(200), [], parts[0] * 3, parts[0]]
    texts += [sum((pick.choice([pick.choice(parts), text(pick.randrange(40))]) for _ in range(pick.randrange(7))), []) for _ in range(80)]
    space = lambda t: "".join(w + pick.choice([" ", "\n", " \t"]) for w in t)
    rows = [(i, space(t)) for i, t in enumerate(texts)] + [(len(texts), None)]

    having = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - 50):
            having.setdefault(tuple(t[k : k + 51]), set()).add(i)
    want = {len(texts): (0, 0)}
    for i, t in enumerate(texts):
        runs, words = [], set()
        for k in range(len(t) - 50):
            if len(having[tuple(t[k : k + 51])]) > 1:
                runs += [k] if not words or k > max(words) + 1 else []
                words |= set(range(k, k + 51))
        want[i] = len(runs), len(words)
    assert (want[0], want[1], want[2], want[3]) == ((1, 51), (1, 51), (0, 0), (0, 0))

    monkeypatch.setattr(repeats, "COMMON", common)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs, passage=51, compared_words=compared).collect()}
    assert {i: (r.n_shared_passages, r.n_shared_words) for i, r in got.items()} == want
    assert got[1].n_removed == 0 and got[1].kept == rows[1][1].encode()
