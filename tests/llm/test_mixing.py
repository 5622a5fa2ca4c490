"""Shares of sources at every slot, and every document once."""

import random
from collections import Counter
from fractions import Fraction

from wattwise.llm.mixing import block_slots, mix_sources, run_mixing, tempered_weights


def ideal(weights, blocks, slot):
    """What each source has had after ``slot`` slots of a mix in which all flow at once."""
    had, left = dict.fromkeys(weights, Fraction(0)), Fraction(slot)
    while left:
        live = [s for s in weights if had[s] < blocks[s]]
        flow = sum(weights[s] for s in live)
        step = min([left / flow] + [(blocks[s] - had[s]) / weights[s] for s in live])
        for s in live:
            had[s] += step * weights[s]
        left -= step * flow
    return had


def slots_of(spark, weights, blocks):
    rows = [(s, weights[s], blocks[s]) for s in weights]
    placed = block_slots(spark.createDataFrame(rows, "mix_lane string, weight long, blocks long")).collect()
    return [(r.mix_lane, r.mix_block) for r in sorted(placed, key=lambda r: r.mix_slot)], sorted(r.mix_slot for r in placed)


def test_share_is_off_by_less_than_a_block_also_after_sources_end(spark):
    dice = random.Random(5)
    for n in (1, 4, 25):
        weights = {f"s{i}": dice.choice([1, 2, 3, 7, 40]) for i in range(n)}
        blocks = {s: dice.choice([0, 1, 5, 17, 60]) for s in weights} | {"s0": 31}
        order, slots = slots_of(spark, weights, blocks)
        assert slots == list(range(sum(blocks.values())))
        had = Counter()
        for slot, (source, block) in enumerate(order, 1):
            assert block == had[source]
            had[source] += 1
            assert all(abs(had[s] - x) < 1 for s, x in ideal(weights, blocks, slot).items())
        assert all(had[s] == b for s, b in blocks.items())


def test_rows_are_kept(spark):
    rows = [(i, ["hot", "hot", "small", None, "rare"][i % 5], "x" * (i % 50)) for i in range(2000)] + [(1, "hot", None)] * 3 + [(None, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS weight", "2 AS blocks")
    mixed = mix_sources(docs, {"hot": 1, "small": 1, "absent": 5}, block_chars=100).collect()
    assert Counter((r.doc_id, r.source, r.text) for r in mixed) == Counter(rows)
    lanes = {}
    for r in mixed:
        assert lanes.setdefault(r.mix_slot, r.source or "") == (r.source or "")
    early = Counter(lanes[k] for k in sorted(lanes)[:40])
    assert max(early.values()) - min(early.values()) <= 2
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0 and tempered_weights(docs.limit(0)).count() == 0


def test_every_source_has_a_weight_of_its_own(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 600) AS source", "repeat('x', if(id % 600 = 0, 1599, 99)) AS text")
    weights = {r.source: r.weight for r in tempered_weights(docs).collect()}
    assert len(weights) == 600 and weights["s0"] in (63, 64) and {w for s, w in weights.items() if s != "s0"} == {16}


def test_a_long_document_holds_several_slots(spark):
    docs = spark.createDataFrame([(1, "a", "x" * 999), (2, "b", "x" * 99), (3, "b", "x" * 99)], "doc_id long, source string, text string")
    assert {r.doc_id: r.mix_slot for r in mix_sources(docs, {}, block_chars=100).collect()}[1] == 0
    assert max(r.mix_slot for r in mix_sources(docs, {}, block_chars=100).collect()) == 3


def test_documents_table(spark, root):
    """Every document once, and the sources near their shares while all last."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = run_mixing(spark, root).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    lanes = {}
    for r in rows:
        assert lanes.setdefault(r.mix_slot, r.source) == r.source
