"""Access to the warehouse: one parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of the energy and shop warehouse, by name.
WAREHOUSE_TABLES = (
    "energy_customers",
    "bills",
    "payments",
    "meter_readings",
    "customer_dim",
    "customer_updates",
    "campaign_offers",
    "shop_orders",
    "order_details",
    "purchase_lines",
    "products",
    "staff",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
