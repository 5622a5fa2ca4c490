"""Near-duplicate classes against all pairs of exact shingle sets."""

import random

import numpy as np

from wattwise.llm.near_duplicates import keep_one, near_duplicate_classes, signatures


def shingle_set(text, size=5):
    words = text.split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows):
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = {i: shingle_set(t) for i, t in rows if t is not None}
    texts = dict(rows)
    for a in sets:
        for b in sets:
            if a < b:
                union = len(sets[a] | sets[b])
                if texts[a] == texts[b] or (union and len(sets[a] & sets[b]) >= 0.8 * union):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: find(i) for i, _ in rows}


def made_rows():
    """Made-up documents: clean ones, copies with a few words changed, short and missing texts."""
    pick = random.Random(7)
    rows = [(i, " ".join(pick.choice("abcdefghij") + str(pick.randrange(300)) for _ in range(pick.randrange(30, 300))))
            for i in range(60)]
    for i in range(60, 160):
        words = rows[pick.randrange(40)][1].split()
        for _ in range(pick.randrange(0, 4)):
            words[pick.randrange(len(words))] = "changed" + str(pick.randrange(99))
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, None), (202, ""), (203, ""), (204, "two words"), (205, "two words"), (206, "x " * 20000), (207, "x " * 19000)]
    return rows


def test_classes_equal_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, id string").repartition(7)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == brute(rows)
    kept = {r.doc_id for r in keep_one(docs, near_duplicate_classes(docs)).collect()}
    assert kept == {i for i, c in brute(rows).items() if i == c}


def test_signature_estimates_probability_jaccard():
    n, shared = 4000, 2000
    a = np.arange(1, 1 + n, dtype=np.uint64)
    b = np.arange(1 + n - shared, 1 + 2 * n - shared, dtype=np.uint64)
    both = signatures(np.concatenate((a, b)), np.ones(2 * n), np.repeat([0, 1], n), 2, 4000)
    assert abs((both[0] == both[1]).mean() - shared / (2 * n - shared)) < 0.03


def test_repeated_line_does_not_hide_a_copy(spark):
    """Made-up texts that differ only in how often one line comes."""
    rows = []
    for k in range(20):
        words, line = [f"w{k}x{i}" for i in range(300)], f"again and again the same nine words {k} here "
        rows += [(2 * k, " ".join(words) + " " + line), (2 * k + 1, " ".join(words) + " " + line * 200)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == brute(rows) == {i: i - i % 2 for i in range(40)}


def test_copies_that_only_resemble_their_original(spark):
    """Made-up copies of one text, each changed in other places; the original has the highest id."""
    pick = random.Random(3)
    first = [f"w{i}" for i in range(300)]
    rows = [(900, " ".join(first))]
    for k in range(600):
        words = list(first)
        for i in range(6):
            words[50 * i + 5 + pick.randrange(40)] = f"changed{k}x{i}"
        rows.append((k, " ".join(words)))
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 601 and {r.class_id for r in found} == {0}


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
