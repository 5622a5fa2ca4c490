"""Even shards, gapless slots, and groups that stay together."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wattwise.llm.sharding import shard_rows

CASES = {
    "one large group": [1] * 700 + [None] * 300 + [2] * 30 + list(range(10, 400)),
    "all rows linked": [i % 90 for i in range(1500)],
    "few rows": [1, 1, None],
    "none": [],
}


@pytest.mark.parametrize("case", CASES)
def test_shards(spark, case):
    groups = CASES[case]
    docs = spark.createDataFrame([(i // 2, g) for i, g in enumerate(groups)], "doc_id long, g long").selectExpr("*", "5 AS n")
    rows = shard_rows(docs, F.col("g"), shards=12).collect()
    assert Counter((r.doc_id, r.g) for r in rows) == Counter((i // 2, g) for i, g in enumerate(groups))
    slots, spread = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        spread[r.g].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(12)]
    assert sum(sizes) == len(groups) and max(sizes) - min(sizes) <= 1
    if case == "one large group":
        assert len(spread[2]) == 1 and len(spread[1]) <= 8  # six would hold it
    if case == "all rows linked":
        assert sum(len(s) for s in spread.values()) < 300  # over 1,000 before any move
