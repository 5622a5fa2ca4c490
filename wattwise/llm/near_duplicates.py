"""Near-duplicate documents by ProbMinHash signatures.

A document is the set of its five-word shingles.  Every shingle sends
exponential arrivals, at the rate of its weight, to random registers; a register
keeps the shingle that arrives first.  All weights are 1, however often a shingle
occurs, so two documents agree in a register with a chance equal to the Jaccard
similarity that decides about them.  Arrivals stop as soon as they are later than
everything a document's registers hold.

Bands of registers propose pairs, and the shingle sets of a pair decide.
Equal texts are one candidate, and inside a band every candidate meets one
representative instead of all others, so a group of any size costs one pair a
member.  Classes that still share a band afterwards meet once more through
other representatives.  Where several are left even then, all their members are
compared, in blocks that spread a large band over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.buffers import mix, shingles, text_bytes, text_slices
from wattwise.llm.frames import connected, read_table, stored

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 20, 5
BLOCK, WIDTH = 256, 4096  # documents in a block, and shingles looked at together, when all pairs are compared


def signatures(element: np.ndarray, weight: np.ndarray, owner: np.ndarray, owners: int,
               registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row for each owner: the element that
    arrives first in each register (0 where an owner has no elements)."""
    first = np.full(owners * registers, np.inf)
    kept = np.zeros(owners * registers, np.uint64)
    time, draw = np.zeros(len(element)), element
    while len(element):
        draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        place = owner * registers + (mix(~draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        kept[place[won]] = element[won]
        alive = time < first.reshape(owners, registers).max(1)[owner]
        element, weight, owner, time, draw = (x[alive] for x in (element, weight, owner, time, draw))
    return kept.reshape(owners, registers)


def _describe(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            raw, at = text_bytes(batch.column("text"))
            shingle, owner = shingles(raw, at, size)
            order = np.lexsort((shingle, owner))
            shingle, owner = shingle[order], owner[order]
            new = np.ones(len(shingle), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
            head = np.flatnonzero(new)
            shingle, owner = shingle[head], owner[head]
            n = batch.num_rows
            kept = signatures(shingle, np.ones(len(shingle)), owner, n, bands * rows)
            band = np.zeros((n, bands), np.uint64)
            for k in range(rows):
                band = mix(band * np.uint64(3) + kept[:, k::rows])
            band = mix(band + np.arange(bands, dtype=np.uint64))
            held = np.bincount(owner, minlength=n)
            ends = np.concatenate(([0], np.cumsum(held))).astype(np.int32)
            has = held > 0
            bands_at = np.concatenate(([0], np.cumsum(has * bands))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.ListArray.from_arrays(bands_at, band[has].reshape(-1).view(np.int64)),
                pa.ListArray.from_arrays(ends, (shingle >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            ], ["id", "bands", "shingles"])

    return run


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the Jaccard similarity."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    small, large = F.least(F.size("sa"), F.size("sb")), F.greatest(F.size("sa"), F.size("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "a").join(two, "b").where(small >= similarity * large)
            .where(both >= similarity * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def _merge(similarity: float):
    """Compare all documents of a cell; rows (a, b) link the roots of classes that belong together."""

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        root, lists = cell["root"].to_numpy(), cell["shingles"].chunk(0)
        size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        _, place, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = count[place] > 1
        owner, place = np.repeat(np.arange(len(root)), size)[shared], (np.cumsum(count > 1) - 1)[place[shared]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        both = np.zeros((len(root), len(root)), np.float32)
        for at in range(0, int((count > 1).sum()), WIDTH):
            here = slice(*np.searchsorted(place, (at, at + WIDTH)))
            has = np.zeros((len(root), WIDTH), np.float32)
            has[owner[here], place[here] - at] = 1
            both += has @ has.T
        both = both.astype(np.float64)
        alike = (both >= similarity * (size[:, None] + size - both)) | (root[:, None] == root)
        least, before = root, None
        while before is None or (least != before).any():
            before, least = least, np.where(alike, least, np.iinfo(np.int64).max).min(1)
        links = np.unique(np.stack((root, least))[:, root != least], axis=1)
        return pa.table({"a": links[0], "b": links[1]})

    return run


def _settle(shared: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the classes that still share a band: every two members of
    different classes are compared.

    The largest class of a band needs no comparison within itself, so its
    blocks meet only those of the other classes.
    """
    members = shared.join(roots, shared["id"] == roots["node"], "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    crowds = members.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes")).where("classes > 1")
    crowds = crowds.select("band", F.col("main.root").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("mains"),
                           F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"))
    largest, deal = F.col("root") == F.col("main"), F.xxhash64("id")
    dealt = members.join(crowds, "band").withColumns({
        "block": F.when(largest, F.col("others") + F.pmod(deal, "mains")).otherwise(F.pmod(deal, "others")),
        "blocks": F.col("others") + F.when(largest, 0).otherwise(F.col("mains"))})
    meets = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("block")))
    cells = dealt.select("band", "id", "root", "block", meets.alias("other")).select(
        "band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "id", "root")
    return cells.join(sets.select("id", "shingles"), "id").groupBy("band", "one", "two").applyInArrow(
        _merge(similarity), "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           words: int = WORDS, similarity: float = SIMILARITY,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row (id, class_id) for each distinct id of ``docs``: the smallest id
    among the documents it is linked with, itself included.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity``, or when their texts are
    equal.  Texts with fewer words are one shingle.  A null text is linked with
    nothing; a null id is left out; of rows that repeat an id all texts count.
    """
    kind = docs.schema[id_column].dataType
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    same = stored(docs.select("id", F.when(F.col("text").isNotNull(), F.md5("text")).alias("digest")), "digests")
    groups = same.where("digest is not null").groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    copies = same.join(groups.where("copies > 1"), "digest").select(F.col("id").alias("a"), F.col("rep").alias("b"))

    described = stored(docs.where("text is not null").mapInArrow(
        _describe(words, bands, rows), "id long, bands array<long>, shingles array<int>"), "signatures")
    keys = described.select("id", "bands").join(groups.select(F.col("rep").alias("id")), "id", "left_semi").select(
        "id", F.explode("bands").alias("band"))
    met = keys.groupBy("band").agg(F.min("id").alias("rep"), F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(met.select("band", "rep"), "band").select("band", "id", "rep"), "bands")
    pairs = shared.where("id <> rep").select(F.col("id").alias("a"), F.col("rep").alias("b")).distinct()
    links = stored(_alike(pairs, described, similarity), "pairs")

    # bands where several classes meet: each class's first member there is compared with one picked at random
    roots = connected(links)
    classed = shared.join(roots, shared["id"] == roots["node"], "left").select(
        "band", "id", F.coalesce("root", "id").alias("root"))
    heads = classed.groupBy("band", "root").agg(F.min_by("id", F.xxhash64("id", "band")).alias("id"))
    picked = heads.groupBy("band").agg(F.min_by("id", F.xxhash64("band", "id")).alias("rep"), F.count("*").alias("n")).where("n > 1")
    more = heads.join(picked, "band").where("id <> rep").select(
        F.greatest("id", "rep").alias("a"), F.least("id", "rep").alias("b")).distinct()
    links = stored(links.unionAll(_alike(more.join(links, ["a", "b"], "left_anti"), described, similarity)), "pairs")

    # a band's first representative has met all others there
    links = links.unionAll(_settle(shared.where("id <> rep"), connected(links), described, similarity))
    roots = connected(links.unionAll(copies))
    ids = same.select("id").distinct()
    return ids.join(roots, ids["id"] == roots["node"], "left").select(
        F.col("id").cast(kind).alias(id_column), F.coalesce("root", "id").cast(kind).alias("class_id"))


def keep_one(docs: DataFrame, classes: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents whose id names their class: one of each group."""
    return docs.join(classes.where(F.col(id_column) == F.col("class_id")).select(id_column), id_column, "left_semi")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
