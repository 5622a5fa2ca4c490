"""Ranking operators: exact global positions and tiles, n-th highest, top-n.

A global ``row_number()`` or ``ntile()`` window has no partition key, so Spark
moves every row into one task.  ``positions`` gives the same exact 1-based
position without that bottleneck: rows are range-partitioned on the full sort
key (so even a value shared by a third of the rows is split by the tie-break
columns), sorted inside each partition, numbered locally, and shifted by the
row counts of the partitions before them.  Those counts are one row per
partition, so the offsets table has a proven size bound and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
ROWS_PER_RANGE = 200_000  # target rows per range partition when the row count is known


def positions(df: DataFrame, order_by: Sequence[Column], name: str = "position",
              partitions: int | None = None, rows: int | None = None) -> DataFrame:
    """Add ``name``: the exact 1-based position of each row in ``order_by`` order.

    ``order_by`` must make the order total (end it with a unique key).  The
    numbered frame is checkpointed once, so the sampled range boundaries and
    the ids cannot change between the count and the final read.  With a
    known row count, the number of ranges follows it (about
    ``ROWS_PER_RANGE`` rows each, at most the shuffle partition setting).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions is None and rows is not None:
        n = max(1, min(n, -(-rows // ROWS_PER_RANGE)))
    numbered = (
        df.repartitionByRange(max(n, 1), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_ww_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    numbered = numbered.withColumn("_ww_part", F.shiftright("_ww_mid", _LOCAL_BITS)).withColumn(
        "_ww_local", F.col("_ww_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = numbered.groupBy("_ww_part").agg(F.count(F.lit(1)).alias("_ww_n"))
    # one row per partition: a single-task window here is bounded by the partition count
    offsets = counts.select(
        "_ww_part",
        (F.sum("_ww_n").over(Window.orderBy("_ww_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_ww_off"),
    ).fillna(0, ["_ww_off"])
    out = numbered.join(F.broadcast(offsets), "_ww_part").withColumn(
        name, F.col("_ww_off") + F.col("_ww_local") + F.lit(1)
    )
    return out.drop("_ww_mid", "_ww_part", "_ww_local", "_ww_off")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Bucket number of ``position`` among ``total`` rows split into ``tiles``
    consecutive buckets, the first ``total mod tiles`` holding one extra row
    (the classic NTILE rule)."""
    q = F.floor(total / tiles)
    r = total % tiles
    big = r * (q + 1)
    t = F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - 1 - big) / q) + 1
    )
    return t.cast("int")


def with_tiles(df: DataFrame, orders: dict[str, Sequence[Column]], tiles: int = 5,
               checkpoint_input: bool = True) -> DataFrame:
    """Add one NTILE-style column per entry of ``orders`` (name -> total order),
    computed with distributed exact positions.  The input is checkpointed
    once so the count and every ordering read the same rows; a caller whose
    input is already read from written files can skip that."""
    out = cut_lineage(df) if checkpoint_input else df
    total = out.count()
    for name, order in orders.items():
        out = positions(out, order, "_ww_pos", rows=total)
        out = out.withColumn(name, tile_of(F.col("_ww_pos"), F.lit(total), tiles)).drop("_ww_pos")
    return out


def nth_by_position(df: DataFrame, value: str, n: int, tiebreak: str) -> DataFrame:
    """The single row at position ``n`` ordered by ``value`` descending then
    ``tiebreak`` ascending; rows with a NULL value take no position.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its n
    best rows, so no partition ever holds more than n rows per task.
    """
    ranked = df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(tiebreak).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return ranked.withColumn("_ww_rn", F.row_number().over(w)).where(F.col("_ww_rn") == n).drop("_ww_rn")


def nth_in_groups(df: DataFrame, by: Sequence[str], value: str, n: int, method: str = "dense_rank") -> DataFrame:
    """Rows whose ``value`` has rank ``n`` (descending) within each group of ``by``.

    ``dense_rank`` gives every row tied at the n-th distinct value; ``rank``
    leaves gaps after ties so a group may have no row.  The filter sits
    directly on the rank so Spark plans a ``WindowGroupLimit`` before the
    shuffle's sort.
    """
    fn = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.where(F.col(value).isNotNull()).withColumn("_ww_rank", fn().over(w)).where(
        F.col("_ww_rank") == n
    ).drop("_ww_rank")


def top_n_dense(totals: DataFrame, value: str, n: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose dense rank by ``value`` descending is at most ``n``; ties may
    give more than n rows.

    ``totals`` is one row per entity (already aggregated).  The dense rank of a
    row is 1 + the number of distinct larger values, so the n largest
    distinct values are found first with a top-k (n rows per task), and the
    rank comes from joining that bounded list back; no single-partition
    window over all entities.
    """
    top_vals = (
        totals.where(F.col(value).isNotNull()).select(value).distinct()
        .orderBy(F.col(value).desc()).limit(n)
    )
    ranked_vals = top_vals.withColumn(
        rank_name, F.row_number().over(Window.orderBy(F.col(value).desc())).cast("int")
    )
    return totals.join(F.broadcast(ranked_vals), value).select(*totals.columns, rank_name)
