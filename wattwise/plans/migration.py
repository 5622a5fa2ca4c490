"""Migrating the shop tables to a target store and reconciling the copy:
range copies, delta copies, counts, checksums, missing rows, orphans and a
size inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.reconcile import (
    compare_checksums,
    compare_counts,
    copy_by_range,
    copy_since,
    orphans,
    row_diff,
)
from wattwise.session import fresh_dir
from wattwise.sources.files import table_inventory
from wattwise.sources.tables import WAREHOUSE_TABLES, read_table

DELTA_CUTOFF = dt.date(2024, 7, 1)


def orphan_lines(details: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with a missing order, buyer or product (a NULL key is missing).
    A line whose order is missing has no buyer to check (missing_customer NULL)."""
    o = orders.select("order_id", F.col("customer_id").alias("_buyer"), F.lit(True).alias("_has_order"))
    lines = details.select("detail_id", "order_id", "product_id").join(o, "order_id", "left")
    flagged = orphans(lines, [
        ("_no_customer", customers, "customer_id", "_buyer"),
        ("missing_product", products, "product_id", "product_id"),
    ])
    missing_order = F.col("_has_order").isNull()
    out = flagged.select(
        "detail_id", "order_id", missing_order.alias("missing_order"),
        F.when(~missing_order, F.col("_no_customer")).alias("missing_customer"),
        "missing_product",
    )
    return out.where(F.col("missing_order") | F.coalesce(F.col("missing_customer"), F.lit(False)) | F.col("missing_product"))


def reconcile_report(name: str, source: DataFrame, target: DataFrame, parent: DataFrame, parent_key: str,
                     child_column: str) -> DataFrame:
    """Four checks for one migrated table: row counts, checksums, distinct
    source rows missing from the target, and target rows with an orphaned
    reference.  Each check is a one-row aggregate; the report is their union."""
    counts = compare_counts(source, target).select(
        F.lit("row_count").alias("check"), F.col("source_count").cast("string").alias("source_value"),
        F.col("target_count").cast("string").alias("target_value"),
        (F.col("source_count") == F.col("target_count")).alias("passed"),
    )
    sums = compare_checksums(source, target, name).select(
        F.lit("checksum").alias("check"), F.col("source_checksum").alias("source_value"),
        F.col("target_checksum").alias("target_value"), F.col("same").alias("passed"),
    )
    missing = row_diff(source, target).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("missing_in_target").alias("check"), F.col("n").cast("string").alias("source_value"),
        F.lit(None).cast("string").alias("target_value"), (F.col("n") == 0).alias("passed"),
    )
    orphaned = (
        orphans(target.select(child_column), [("_orphan", parent, parent_key, child_column)])
        .agg(F.count_if("_orphan").alias("n"))
        .select(
            F.lit("orphans").alias("check"), F.lit(None).cast("string").alias("source_value"),
            F.col("n").cast("string").alias("target_value"), (F.col("n") == 0).alias("passed"),
        )
    )
    report = counts.unionByName(sums).unionByName(missing).unionByName(orphaned)
    return report.select(F.lit(name).alias("table_name"), "check", "source_value", "target_value", "passed")


def reconcile_orders(orders: DataFrame, details: DataFrame, orders_target: DataFrame, details_target: DataFrame,
                     customers: DataFrame, products: DataFrame) -> DataFrame:
    return reconcile_report("shop_orders", orders, orders_target, customers, "customer_id", "customer_id").unionByName(
        reconcile_report("order_details", details, details_target, products, "product_id", "product_id")
    )


# ---------------------------------------------------------------- jobs


def run_orders_batched_copy(spark: SparkSession, root: str, batch_size: int = 10000) -> DataFrame:
    """Copies shop_orders to a new target folder by id range; returns rows per range."""
    orders = read_table(spark, root, "shop_orders")
    return copy_by_range(orders, "order_id", fresh_dir(spark, "migration", "shop_orders"), batch_size)


def run_orders_delta_copy(spark: SparkSession, root: str, cutoff: dt.date = DELTA_CUTOFF) -> DataFrame:
    """Appends the orders dated after the cut-off to the target and returns them as appended."""
    target = fresh_dir(spark, "migration", "shop_orders_delta")
    copy_since(read_table(spark, root, "shop_orders"), "order_date", cutoff, target)
    return spark.read.parquet(target)


def run_orders_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order, buyer or product has no parent row."""
    return orphan_lines(
        read_table(spark, root, "order_details"), read_table(spark, root, "shop_orders"),
        read_table(spark, root, "energy_customers"), read_table(spark, root, "products"),
    )


def run_dataset_size_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, data files and bytes per warehouse table, largest first."""
    return table_inventory(spark, root, WAREHOUSE_TABLES)


__all__ = [
    "compare_checksums", "compare_counts", "orphan_lines", "reconcile_orders", "reconcile_report", "row_diff",
    "run_dataset_size_inventory", "run_orders_batched_copy", "run_orders_delta_copy", "run_orders_orphan_check",
]
