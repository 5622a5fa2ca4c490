"""Migration and reconciliation: range copies, counts, checksums, row
differences and orphan checks.

Everything is a distributed aggregate or anti-join; nothing is sampled and no
table passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions import row_fingerprint


def copy_by_range(df: DataFrame, key: str, dst: str, batch_size: int = 10000) -> DataFrame:
    """Copy a table in half-open key ranges [min + k*b, min + (k+1)*b).

    Instead of one statement per range, the batch number is a column and the
    copy is one parallel write (range-partitioned on the key, so files follow
    key ranges).  Every row lands exactly once whatever the gaps in the keys.
    Returns the rows copied per range, counted from the written target.
    """
    lo = df.select(F.min(key)).scalar()
    batch = F.floor((F.col(key) - lo) / F.lit(batch_size)).cast("bigint")
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, key).write.mode("errorifexists").parquet(dst)
    copied = df.sparkSession.read.parquet(dst)
    report = copied.groupBy(batch.alias("batch_no")).agg(F.count(F.lit(1)).alias("row_count"))
    return report.select(
        "batch_no",
        (F.lit(lo) + F.col("batch_no") * batch_size).cast("bigint").alias("id_from"),
        (F.lit(lo) + (F.col("batch_no") + 1) * batch_size).cast("bigint").alias("id_to"),
        F.col("row_count").cast("bigint"),
    )


def copy_since(df: DataFrame, column: str, cutoff, dst: str) -> DataFrame:
    """Append the rows with ``column`` strictly after ``cutoff`` to ``dst``; the
    filter reaches the source scan.  Returns the appended rows."""
    delta = df.where(F.col(column) > F.lit(cutoff))
    delta.write.mode("append").parquet(dst)
    return delta


def compare_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target row counts side by side, from one aggregate over the
    union of 0/1 flags (no join)."""
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    flags = source.select(one.alias("s"), zero.alias("t")).unionByName(target.select(zero.alias("s"), one.alias("t")))
    return flags.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_count"),
    )


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of a whole table.

    The checksum is the exact DECIMAL sum of 60-bit row fingerprints, so it
    ignores row order and file layout, counts repeated rows, and tells
    (NULL, 1) from (1, NULL).  Summation is partial per task.
    """
    fp = row_fingerprint(df.columns)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(fp.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("_sum"),
    ).select("rows", F.concat(F.col("rows").cast("string"), F.lit(":"), F.col("_sum").cast("string")).alias("checksum"))


def compare_checksums(source: DataFrame, target: DataFrame, target_name: str) -> DataFrame:
    """One row: row counts, checksums and whether the two tables are equal as multisets."""
    sides = table_checksum(source).withColumn("_side", F.lit("s")).unionByName(
        table_checksum(target).withColumn("_side", F.lit("t"))
    )
    is_s, is_t = F.col("_side") == "s", F.col("_side") == "t"
    # two one-row aggregates folded into one row by a global aggregate (no join)
    both = sides.agg(
        F.max(F.when(is_s, F.col("rows"))).alias("source_rows"),
        F.max(F.when(is_t, F.col("rows"))).alias("target_rows"),
        F.max(F.when(is_s, F.col("checksum"))).alias("source_checksum"),
        F.max(F.when(is_t, F.col("checksum"))).alias("target_checksum"),
    )
    return both.select(
        F.lit(target_name).alias("target_name"), "source_rows", "target_rows", "source_checksum", "target_checksum",
        ((F.col("source_checksum") == F.col("target_checksum")) & (F.col("source_rows") == F.col("target_rows")))
        .alias("same"),
    )


def row_diff(source: DataFrame, target: DataFrame, key: str | None = None, n: int | None = None) -> DataFrame:
    """Distinct source rows with no equal target row (NULL equals NULL).

    ``subtract`` is EXCEPT DISTINCT, planned as a null-safe left anti join
    after de-duplication.  With ``n`` only the first n source rows by ``key``
    are compared (a top-k), against the whole target.
    """
    src = source
    if n is not None:
        if key is None:
            raise ValueError("a sample of n rows needs the key that orders them")
        src = source.orderBy(key).limit(n)
    return src.select(*source.columns).subtract(target.select(*source.columns))


def orphans(df: DataFrame, references: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Flag rows whose references are missing: for each (flag name, parent,
    parent key, child column), the flag is true when the child column is NULL
    or absent from the parent's distinct keys.  Spark chooses the join:
    it broadcasts small parents and splits hot child keys of large ones."""
    out = df
    for flag, parent, pkey, col in references:
        keys = parent.select(F.col(pkey).alias(f"_ww_{flag}")).where(F.col(f"_ww_{flag}").isNotNull()).distinct()
        out = out.join(keys, out[col] == keys[f"_ww_{flag}"], "left").withColumn(
            flag, F.col(f"_ww_{flag}").isNull()
        ).drop(f"_ww_{flag}")
    return out
