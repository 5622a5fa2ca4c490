"""The stages in turn: clean documents stay, junk and copies go."""

import os

import corpus_pipeline
from wattwise.llm.near_duplicates import near_duplicate_classes


def test_stages(spark, root):
    docs = first = spark.read.parquet(os.path.join(root, "documents.parquet"))
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
        assert docs.dtypes == first.dtypes, name
        ids[name] = {r.doc_id for r in docs.collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(root, "labels.parquet")).collect()}
    words = {r.doc_id: len(r.text.split()) for r in first.collect()}
    good = {i for i, q in labels.items() if q == 1 and words[i] >= 60}
    assert len(good - ids["quality rules"]) <= 0.01 * len(good)
    assert not {i for i, q in labels.items() if q == 0} & ids["quality rules"]
    assert ids["near duplicates"] == ids["personal data"] == ids["mixing sources"] < ids["quality rules"]
    assert near_duplicate_classes(docs).where("doc_id <> class_id").count() <= 2  # masking may make two texts alike
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} == ids["mixing sources"]


def test_one_row_stays_of_each_class_whatever_its_id(spark):
    """Made-up rows with missing, shared and repeated ids."""
    text = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (None, text["c"]), (3, text["d"]), (3, text["d"]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[4], rows[6]], key=str)


def test_sources_keep_their_shares_over_the_packed_sequences(spark):
    """Made-up sources: one writes twice as much as the other, and its documents come first."""
    rows = [(i, "large" if i < 2000 else "small", f"word{i} " * 60) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_sources(docs, {"large": 1, "small": 1}, block_chars=5000).orderBy("mix_slot", "mix_offset", "doc_id").select("doc_id", "source", "text"), "mixed")
    packed = corpus_pipeline.pack_documents(mixed, corpus_pipeline.default_tokenizer(), place=corpus_pipeline.stored_place(), group_docs=100)
    source = {i: name for i, name, _ in rows}
    order = [source[r.doc_id] for r in sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))]
    for upto in (400, 1000, 1900):  # the small source ends at about 2000 documents
        assert abs(order[:upto].count("large") - upto / 2) <= 100
