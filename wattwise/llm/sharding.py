"""Shards of equal row counts that keep linked documents together.

Documents are linked when they have the same group, such as equal texts.
Label propagation works on how many rows of each group lie in each shard: in
every round the rows of a group move to the shard that holds most of it, as far
as that shard's quota allows.  Rows without links then fill the shards up, so
counts differ by one at most whatever the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.frames import read_table, running_total, stored

SHARDS, ROUNDS = 40, 12


def _quota(rows: int, shards: int, shard: Column) -> Column:
    return F.lit(rows // shards) + (shard < rows % shards).cast("int")


def propagate(groups: DataFrame, rows: int, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Cells (grp, shard, n): how many rows of each group (grp, n) go to each shard."""
    dealt = running_total(groups, [], F.col("grp"), F.col("n"), "at")
    cells = dealt.select("grp", "n", "at", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(shards)) - 1)).alias("i")).select(
        "grp", ((F.col("at") + F.col("i")) % shards).cast("int").alias("shard"), F.ceil((F.col("n") - F.col("i")) / shards).alias("n"))
    cells = stored(cells, "cells")
    exchange = False  # first use free room; when that is gone, let groups change places
    for _ in range(rounds):
        rank = F.struct("n", F.xxhash64("grp", "shard"))
        most = cells.groupBy("grp").agg(F.max(rank).alias("most"))
        # a quota counts rows that want to leave as gone; rows that then find no place are dealt out at the end
        load = cells.join(most, "grp").groupBy("shard").agg(
            F.sum("n").alias("load"), F.sum(F.when(rank < F.col("most"), F.col("n")).otherwise(0)).alias("out"))
        free = stored(load.select("shard", (_quota(rows, shards, F.col("shard")) - F.col("load")).alias("empty"), "out"), "free")
        open_cells = cells.join(F.broadcast(free), "shard").where("empty + out > 0" if exchange else "empty > 0")  # a row for each shard
        best = open_cells.groupBy("grp").agg(F.max(F.struct(*[rank[c].alias(c) for c in ("n", "col2")], "shard")).alias("to"))
        wish = cells.join(best, "grp", "left").select(
            "grp", "shard", "n", F.when(rank < F.struct("to.n", "to.col2"), F.col("to.shard")).otherwise(F.col("shard")).alias("target"))
        wish = stored(wish, "wish")
        leaving = wish.where("shard <> target")
        room = free.join(leaving.groupBy("shard").agg(F.sum("n").alias("leave")), "shard", "left").select(
            F.col("shard").alias("target"), (F.col("empty") + F.coalesce("leave", F.lit(0))).alias("free"))
        moves = running_total(leaving, ["target"], F.struct("grp", "shard"), F.col("n"), "before").join(F.broadcast(room), "target")
        taken = F.greatest(F.lit(0), F.least("n", F.col("free") - F.col("before")))
        moves = stored(moves.withColumn("taken", taken).select("grp", "shard", "target", "n", "taken"), "moves")
        if not moves.agg(F.sum("taken")).first()[0]:
            if exchange:
                break
            exchange = True
            continue
        exchange = False
        kept = wish.where("shard = target").select("grp", "shard", "n").unionByName(
            moves.select("grp", "shard", (F.col("n") - F.col("taken")).alias("n"))).unionByName(
            moves.select("grp", F.col("target").alias("shard"), F.col("taken").alias("n")))
        cells = stored(kept.groupBy("grp", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells")
    return cells


def shard_rows(docs: DataFrame, group: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place there,
    gapless from 0) to every row of ``docs``.

    Shards differ by one row at most.  Rows with the same ``group`` share a
    shard where its quota allows; a larger group fills several.  A null group
    has no links.  Repeated ids and null ids are rows like any others.
    """
    # the row in one column, so that no name clashes; a key of its own, so that repeated rows have an order too
    docs = stored(docs.select(F.struct("*").alias("row"), group.alias("grp"), F.monotonically_increasing_id().alias("row_key")), "rows")
    rows = docs.count()
    groups = stored(docs.where("grp is not null").groupBy("grp").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    cells = propagate(groups, rows, shards)
    cells = running_total(cells, ["shard"], F.col("grp"), F.col("n"), "base")
    upto = Window.partitionBy("grp").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard at most
    cells = cells.withColumn("first", F.coalesce(F.sum("n").over(upto), F.lit(0)))

    linked = running_total(docs.join(groups.select("grp"), "grp", "left_semi"), ["grp"], F.col("row_key"), F.lit(1), "nth")
    at = cells.select("grp", "shard", "first", "n", "base")
    linked = linked.join(at, "grp").where("nth >= first AND nth < first + n").withColumn("slot", F.col("base") + F.col("nth") - F.col("first"))
    linked = stored(linked.select(*docs.columns, "shard", "slot"), "linked")
    placed = linked.where(F.col("slot") < _quota(rows, shards, F.col("shard")))

    spare = docs.join(groups.select("grp"), "grp", "left_anti").unionByName(
        linked.where(F.col("slot") >= _quota(rows, shards, F.col("shard"))).select(*docs.columns))
    spare = running_total(spare, [], F.col("row_key"), F.lit(1), "nth")
    used = {r.shard: r.n for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    gaps, first = [], 0
    for shard in range(shards):
        n = rows // shards + (shard < rows % shards) - used.get(shard, 0)
        gaps.append((shard, first, first + n, used.get(shard, 0)))
        first += n
    gaps = F.broadcast(docs.sparkSession.createDataFrame(gaps, "shard int, first long, until long, used long"))
    spare = spare.join(gaps, (spare["nth"] >= gaps["first"]) & (spare["nth"] < gaps["until"])).withColumn(
        "slot", F.col("used") + F.col("nth") - F.col("first"))
    return placed.unionByName(spare.select(*placed.columns)).select("row.*", "shard", "slot")


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("h"), F.col("text").isNull().alias("none"))
    placed = shard_rows(docs, F.when(~F.col("none"), F.col("h")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
