"""Order MinHash: equal texts, edits, reordered words, and the next document."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from wattwise.llm.order_fingerprints import likeness, run_order_fingerprints, with_next, with_order_minhash


def test_likeness_follows_edits_and_order(spark):
    pick = random.Random(3)
    words = [f"w{pick.randrange(5000)}" for _ in range(1000)]
    few = [w if pick.random() > 0.02 else "new" for w in words]
    many = [w if pick.random() > 0.3 else "new" for w in words]
    blocks = [words[i : i + 10] for i in range(0, 1000, 10)]
    pick.shuffle(blocks)
    moved = [w for b in blocks for w in b]
    texts = [words, list(words), few, many, moved, ["other"] * 1000]
    rows = spark.createDataFrame([(" ".join(words), " \n".join(t)) for t in texts], "a string, b string")
    near = [r[0] for r in with_order_minhash(with_order_minhash(rows, "a", "x"), "b", "y").select(likeness("x", "y")).collect()]
    assert near[0] == near[1] == 1.0
    assert near[2] > 0.8 > near[3] > near[5] and near[4] < 0.8


def test_occurrences_are_numbered(spark):
    rows = spark.createDataFrame([("a b " * 50, "a b " * 500), ("x", "x"), ("", None), ("x", "")], "a string, b string")
    near = [r[0] for r in with_order_minhash(with_order_minhash(rows, "a", "x"), "b", "y").select(likeness("x", "y")).collect()]
    assert near[0] < 0.5 and near[1:] == [1.0, 1.0, 0.0]


def test_next_row(spark):
    keys = random.Random(1).sample(range(-5000, 5000), 700)
    rows = with_next(spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string"), "k", ["v"]).collect()
    keys.sort()
    assert {r.k: r.next_v for r in rows} == {a: str(b) for a, b in zip(keys, keys[1:] + keys[:1])} and len(rows) == 700
    tied = with_next(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string"), "k", ["v"]).collect()
    assert sorted(r.next_v for r in tied) == ["a", "b", "c"]


def test_documents(spark, small_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_root, "documents.parquet")).collect()}
    ids = sorted(texts)
    rows = run_order_fingerprints(spark, small_root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, after = texts[r.doc_id] or "", texts[ids[(ids.index(r.doc_id) + 1) % len(ids)]] or ""
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert r.n_chars == len(text) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_next(with_order_minhash(empty, "text", "p"), "doc_id", ["p"]).withColumn("x", F.lit(1)).count() == 0
