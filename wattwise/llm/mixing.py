"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks of about ``BLOCK_CHARS``
characters, and every slot of the mix takes one block.  In an ideal mix all
sources flow at once, each at the rate of its weight; one that has ended leaves
its share to the others.  A block is released when the ideal mix starts it and
due when the ideal mix ends it, and each slot goes to the released block that is
due first.  So at any slot, every source has had its share to within one block,
also after other sources have ended.

While a source with the whole-number weight w has w blocks, all others have had
a whole number too.  Such cycles begin with nothing ahead or behind, so Spark
schedules them apart from each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.frames import read_table, running_total, stored

BLOCK_CHARS = 100_000
STEPS, TEMPER = 16, 0.5  # weight of a source of middle rank; sizes count by this power
RUN = 10_000  # cycles that are listed at a time


def schedule(weights: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """The (source, block) of each slot of one cycle, in which source i has
    ``blocks[i]`` blocks, ``weights[i]`` at most."""
    ends = np.argsort(blocks / weights, kind="stable")
    times = (blocks / weights)[ends]
    ended = np.concatenate([[0], np.cumsum(blocks[ends])])  # blocks of the first sources to end
    flow = weights.sum() - np.concatenate([[0], np.cumsum(weights[ends])])  # weight of those that go on

    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    weight = weights[source]

    def parts(done):  # slots that have passed when each source has had ``done`` blocks, as whole slots and a rest
        over = np.searchsorted(times, done / weight)
        whole, rest = np.divmod(done * flow[over], weight)
        return ended[over] + whole, rest > 0

    release, _ = parts(block)
    due, rest = parts(block + 1)
    due = due + rest
    waiting, order, at = [], [], 0
    coming = sorted(zip(release.tolist(), due.tolist(), source.tolist(), block.tolist(), strict=True))
    for slot in range(len(coming)):
        while at < len(coming) and coming[at][0] <= slot:
            heappush(waiting, coming[at][1:])
            at += 1
        order.append(heappop(waiting)[1:])
    return order


def block_slots(sources: DataFrame) -> DataFrame:
    """The slot of every block: (mix_lane, mix_block, mix_slot), for
    ``sources`` (mix_lane, weight, blocks).  Slots are numbered from 0 without gaps."""
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    last = F.expr("(blocks - 1) div weight")
    runs = sources.where("blocks > 0").select("*", F.explode(F.sequence(F.lit(0), F.floor(last / RUN))).alias("run"))
    cycles = runs.select("mix_lane", "weight", "blocks", F.explode(
        F.sequence(F.col("run") * RUN, F.least(last, F.col("run") * RUN + RUN - 1))).alias("cycle"))

    def place(key: tuple, live: pd.DataFrame) -> pd.DataFrame:
        live = live.sort_values("mix_lane")
        cycle, weights, blocks = int(key[0]), live["weight"].to_numpy(), live["blocks"].to_numpy()
        first = cycle * weights
        order = np.array(schedule(weights, np.minimum(weights, blocks - first)))
        start = total - blocks.sum() + first.sum()  # all blocks of ended sources, and what the others have had
        return pd.DataFrame({"mix_lane": live["mix_lane"].to_numpy()[order[:, 0]], "mix_block": first[order[:, 0]] + order[:, 1],
                             "mix_slot": start + np.arange(len(order))})

    return cycles.groupBy("cycle").applyInPandas(place, "mix_lane string, mix_block long, mix_slot long")


def tempered_weights(docs: DataFrame, source_column: str = "source", text_column: str = "text",
                     power: float = TEMPER, steps: int = STEPS) -> DataFrame:
    """A whole-number weight for every source (source, weight), in proportion to
    its characters to the ``power``.  The mean weight is about ``steps``, the least 1.
    Null sources count as one with an empty name."""
    size = F.sum(F.coalesce(F.length(text_column), F.lit(0)) + 1)
    parts = stored(docs.groupBy(F.coalesce(source_column, F.lit("")).alias("source")).agg((size**power).alias("part")), "source-sizes")
    mean = parts.agg(F.avg("part")).first()[0] or 1.0
    return parts.select("source", F.greatest(F.lit(1), F.round(F.col("part") * steps / mean)).cast("long").alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame | Mapping[str, int], id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", block_chars: int = BLOCK_CHARS, size: Column | None = None) -> DataFrame:
    """Add to every row of ``docs`` its ``mix_block``, ``mix_slot`` and
    ``mix_offset``; ordered by slot and offset, the sources come in the
    proportions of ``weights``: positive whole numbers by source, or a table
    (source, weight) with each source once.

    No row is dropped or repeated: a source that ends early leaves its share to
    the others.  Sources without a weight have 1 each; null ones count as one
    with an empty name.  A document counts as one character more than its text
    has, so empty and null texts take part too; one longer than a block holds
    the slots of several.  ``size`` gives the characters where ``docs`` has no text.
    """
    if isinstance(weights, Mapping):
        weights = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight long")
    lane = F.coalesce(source_column, F.lit(""))
    size = F.coalesce(F.length(text_column) if size is None else size, F.lit(0)) + 1
    sources = docs.groupBy(lane.alias("mix_lane")).agg(F.ceil(F.sum(size) / block_chars).alias("blocks")).join(
        weights.select(F.col("source").alias("mix_lane"), "weight"), "mix_lane", "left")
    sources = stored(sources.select("mix_lane", F.coalesce("weight", F.lit(1)).cast("long").alias("weight"), "blocks"), "sources")
    # the row in one column, so that no name clashes
    whole = docs.select(F.struct("*").alias("row"), lane.alias("mix_lane"), F.col(id_column).alias("key"), size.alias("size"))
    ranked = running_total(whole, ["mix_lane"], F.col("key"), F.col("size"), "mix_start")
    ranked = ranked.withColumns({"mix_block": F.floor(F.col("mix_start") / block_chars), "mix_offset": F.col("mix_start") % block_chars})
    # stored, so that Spark knows its size and copies it to all tasks only where it is small
    slots = stored(block_slots(sources), "slots")
    return ranked.join(slots, ["mix_lane", "mix_block"]).select("row.*", "mix_block", "mix_slot", "mix_offset")


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix where large sources count for less than their size."""
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", "source", F.length("text").alias("n_chars"))
    return mix_sources(sizes, tempered_weights(docs), size=F.col("n_chars"))
