"""Manifests against trees built level by level in memory."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from wattwise.llm.manifest import address, row_digest, verify


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(row):
    paths, at = [[] for _ in row], list(range(len(row)))
    while len(row) > 1:
        runs = [row[i : i + 8] for i in range(0, len(row), 8)]
        for path, i in zip(paths, at):
            path.append((i % 8, runs[i // 8]))
        row, at = [h(*run) for run in runs], [i // 8 for i in at]
    return row[0], paths


def expected(rows):
    """rows: (group, id, leaf, found)"""
    rows = sorted(rows, key=lambda r: [(v is not None, v) for v in r])
    groups = list(dict.fromkeys(r[0] for r in rows))
    below = {g: climb([r[2] for r in rows if r[0] == g]) for g in groups}
    root, ends = climb([below[g][0] for g in groups])
    out = []
    for g, end in zip(groups, ends):
        for (_, key, leaf, found), path in zip([r for r in rows if r[0] == g], below[g][1]):
            folded, siblings = found, [x for place, run in path + end for i, x in enumerate(run) if i != place]
            for place, run in path + end:
                folded = h(*run[:place], folded, *run[place + 1 :])
            out.append((g, key, leaf, found, below[g][0], root, h(*siblings), folded, folded == root))
    return out


def check(spark, rows):
    df = spark.createDataFrame(rows, "slot string, tree long, leaf string, found string")  # names that the operator uses itself
    got = [tuple(r) for r in verify(df, "slot", "tree").collect()]
    key = lambda r: [(v is not None, v) for v in r]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_tall_tree_and_many_trees(spark):
    rows = [("big", i, h(f"{i}"), h(f"{i - i % 97 // 96}")) for i in range(5000)]
    rows += [(f"g{i}", i, h(f"g{i}"), h(f"g{i}")) for i in range(600)] + [(None, None, h("x"), h("y"))]
    check(spark, rows + rows[:3])


def test_small_inputs(spark):
    check(spark, [("a", 1, h("1"), h("1"))])
    check(spark, [("a", 1, h("1"), h("1")), ("a", 1, h("1"), h("2")), ("é", 2, h("1"), h("1"))])
    assert verify(spark.createDataFrame([], "a string, b long, leaf string, found string"), "a", "b").count() == 0


def test_row_digest(spark):
    df = spark.createDataFrame([(1, "é|", None), (None, "", "-")], "a long, b string, c string").select(row_digest(["a", "b", "c"]))
    assert [r[0] for r in df.collect()] == [h("1:1", "3:é|", "-"), h("-", "0:", "1:-")]


def test_every_node_has_its_own_place():
    for levels in range(1, 6):
        places = np.concatenate([address(levels, d, np.arange(8**d)) for d in range(levels)])
        assert sorted(places.tolist()) == list(range(len(places)))
    assert address(4, 2, np.arange(2)).tolist() == [9, 18]  # below a top of two levels, subtrees of two levels
