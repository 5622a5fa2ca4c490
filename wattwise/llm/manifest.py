"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are hashed in order, eight neighbours to a node.  The tree is kept in
blocks of three levels of nodes over 512 leaves.  A block's root is a leaf of
the next tier of blocks, so no task ever holds more than one block.  Within a
block, digests lie in van Emde Boas order: the upper half of the levels comes
first, then each subtree below it, all laid out the same way.  A climb from a
leaf to the root therefore stays within few stretches of memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.llm.frames import stored
from wattwise.operators.ranking import positions

FAN = 8
BLOCK_LEVELS = 3  # levels of nodes above a block's leaves
BLOCK = FAN**BLOCK_LEVELS
BYTES = 32  # of a digest; hashed as hex text


def row_digest(columns: Sequence[str]) -> Column:
    """Hex SHA-256 of a row: every value as its UTF-8 size, a colon and itself; a null as a dash."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def _nodes(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (0: the root) in a tree of so many levels."""
    base = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        base += _nodes(upper) + index // FAN**depth * _nodes(levels)
        index = index % FAN**depth
    return base


def _levels(leaves: int, alone: bool) -> int:
    """Levels of a block.  Only a block that is a whole tree may be lower than the others."""
    levels = 1
    while FAN ** (levels - 1) < leaves if alone else levels <= BLOCK_LEVELS:
        levels += 1
    return levels


def _hash(run: bytes) -> bytes:
    return hashlib.sha256(run.hex().encode()).digest()


def _build(table: pa.Table) -> pa.Table:
    """One block from its leaves (tree, slot, size, digest)."""
    tree, slot, size = (table.column(c)[0].as_py() for c in ("tree", "slot", "size"))
    table = table.sort_by("slot")
    row = b"".join(table.column("digest").to_pylist())
    levels = _levels(table.num_rows, size <= BLOCK)
    store = np.zeros((_nodes(levels), BYTES), np.uint8)
    for depth in range(levels - 1, -1, -1):
        store[address(levels, depth, np.arange(len(row) // BYTES))] = np.frombuffer(row, np.uint8).reshape(-1, BYTES)
        if depth:
            row = b"".join([_hash(row[i : i + FAN * BYTES]) for i in range(0, len(row), FAN * BYTES)])
    return pa.table({"tree": pa.array([tree], pa.int64()), "block": pa.array([slot // BLOCK], pa.int64()), "leaves": pa.array([table.num_rows], pa.int64()),
                     "size": pa.array([-(-size // BLOCK)], pa.int64()), "root": pa.array([row], pa.binary()), "nodes": pa.array([store.tobytes()], pa.binary())})


def _climbs(block: pa.Table, slots: np.ndarray) -> list[list[tuple[int, bytes]]]:
    """For every slot, from the leaf up: its place among its siblings, and the digests of them all."""
    nodes, leaves, size = (block.column(c)[0].as_py() for c in ("nodes", "leaves", "size"))
    store = np.frombuffer(nodes, np.uint8).reshape(-1, BYTES)
    levels = _levels(leaves, size == 1)
    above = [(step["place"], step["run"]) for step in block.column("above")[0].as_py()]
    climbs: list[list[tuple[int, bytes]]] = [[] for _ in slots]
    index, count = slots % BLOCK, leaves
    for depth in range(levels - 1, 0, -1):
        row = store[address(levels, depth, np.arange(count))].tobytes()
        runs = [row[i : i + FAN * BYTES] for i in range(0, len(row), FAN * BYTES)]
        for climb, i in zip(climbs, index.tolist(), strict=True):
            climb.append((i % FAN, runs[i // FAN]))
        index, count = index // FAN, len(runs)
    return [climb + above for climb in climbs]


_STEPS_TYPE = "array<struct<place:int,run:binary>>"
_STEPS = pa.list_(pa.struct([("place", pa.int32()), ("run", pa.binary())]))


def _pass_down(leaves: pa.Table, block: pa.Table) -> pa.Table:
    climbs = _climbs(block, leaves.column("slot").to_numpy())
    steps = [[{"place": place, "run": run} for place, run in climb] for climb in climbs]
    return pa.table({"tree": leaves.column("below_tree"), "block": leaves.column("below_block"), "above": pa.array(steps, _STEPS)})


def _prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
    proofs, folded, roots = [], [], []
    for climb, digest, found in zip(_climbs(block, leaves.column("slot").to_numpy()), leaves.column("digest").to_pylist(), leaves.column("found").to_pylist(), strict=True):
        siblings = b"".join([run[: place * BYTES] + run[(place + 1) * BYTES :] for place, run in climb])
        for place, run in climb:
            found = _hash(run[: place * BYTES] + found + run[(place + 1) * BYTES :])
        proofs.append(_hash(siblings).hex()), folded.append(found.hex())
        roots.append((_hash(climb[-1][1]) if climb else digest).hex())
    subroots = [block.column("subroot")[0].as_py().hex()] * leaves.num_rows
    return pa.table({"row": leaves.column("row"), "subroot": subroots, "root": roots, "proof_sha256": proofs, "folded_root": folded})


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """All tiers of blocks over ``leaves`` (tree, slot, size, digest), the lowest first."""
    tiers = []
    most = leaves.agg(F.max("size")).first()[0] or 0
    while not tiers or most > 1:
        blocks = leaves.groupBy("tree", F.expr(f"slot DIV {BLOCK}")).applyInArrow(
            _build, "tree long, block long, leaves long, size long, root binary, nodes binary")
        tiers.append(stored(blocks, "manifest"))
        leaves, most = tiers[-1].select("tree", F.col("block").alias("slot"), "size", F.col("root").alias("digest")), -(-most // BLOCK)
    return tiers


def _joined(leaves: DataFrame, blocks: DataFrame, function, schema: str) -> DataFrame:
    return leaves.groupBy("tree", F.expr(f"slot DIV {BLOCK}")).cogroup(blocks.groupBy("tree", "block")).applyInArrow(function, schema)


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier's blocks, each with the steps from its root to the top.
    ``above`` has those of the trees (tree, block, above)."""
    for upper, lower in zip(tiers[:0:-1], tiers[-2::-1], strict=True):
        nodes = lower.select("tree", F.col("block").alias("slot"), F.col("tree").alias("below_tree"), F.col("block").alias("below_block"))
        above = stored(_joined(nodes, upper.join(above, ["tree", "block"]), _pass_down, f"tree long, block long, above {_STEPS_TYPE}"), "climbs")
    return tiers[0].join(above, ["tree", "block"])


def verify(rows: DataFrame, by: str, order: str, digest: str = "leaf", found: str = "found") -> DataFrame:
    """Build the manifest of ``rows`` and check a copy of them against it.

    ``digest`` holds the hex digest of each row when the manifest was made,
    ``found`` that of the copy.  Rows with equal ``by`` form a tree, ordered
    by ``order``, then digest; a null comes first.  The trees' roots, ordered by
    ``by``, are the leaves of the top tree.  Adds the tree's root (``subroot``),
    the top ``root``, a digest of the siblings on the way there
    (``proof_sha256``), the root that ``found`` leads to (``folded_root``), and
    whether that is the true one (``verified``).
    """
    kept = rows.select(F.struct(*rows.columns).alias("row"), F.col(by).alias("by"), F.col(order).alias("order"),
                       F.unhex(digest).alias("digest"), F.unhex(found).alias("found"))
    placed = positions(kept, [F.asc_nulls_first(c) for c in ("by", "order", "digest", "found")])
    trees = placed.groupBy("by").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    trees = positions(trees, [F.asc_nulls_first("by")], "tree").withColumn("tree", F.col("tree") - 1)
    leaves = stored(placed.join(trees.withColumnRenamed("by", "tree_by"), F.col("by").eqNullSafe(F.col("tree_by"))).select(
        "tree", (F.col("position") - F.col("first")).alias("slot"), "size", "digest", "found", "row"), "leaves")
    tiers = _grow(leaves.select("tree", "slot", "size", "digest"))
    zero, n_trees = F.lit(0).cast("long"), F.lit(trees.count()).cast("long")
    subroots = tiers[-1].select(zero.alias("tree"), F.col("tree").alias("slot"), n_trees.alias("size"), F.col("root").alias("digest"))
    top = _grow(subroots)
    summit = top[-1].select("tree", "block", F.expr(f"cast(array() AS {_STEPS_TYPE})").alias("above"))
    ends = _joined(subroots.select("tree", "slot", F.col("slot").alias("below_tree"), zero.alias("below_block")), _descend(top, summit),
                   _pass_down, f"tree long, block long, above {_STEPS_TYPE}")
    blocks = _descend(tiers, stored(ends, "climbs")).join(subroots.select(F.col("slot").alias("tree"), F.col("digest").alias("subroot")), "tree")
    proven = _joined(leaves.drop("size"), blocks, _prove,
                     f"row {leaves.schema['row'].dataType.simpleString()}, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.select("row.*", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
