"""Load of the shop's raw tables into five tables with keys: customers, products, stores, orders, order items.

Parquet enforces no keys, so the load does.  A row without a key, or whose
references point at no loaded row, is set aside with the reason, and takes the
rows that depend on it along.  Loaded and rejected rows of a table are written
together, in two partitions, so every row is in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwise.operators.ranking import positions
from wattwise.operators.tables import conform
from wattwise.session import fresh_dir
from wattwise.sources.csv import apply_load_options
from wattwise.sources.sinks import publish_snapshot
from wattwise.sources.tables import read_table

# The declared tables, and the widths of their text columns.
SCHEMAS = {
    "customers": "customer_id long, first_name string, last_name string, email string, gender string, city string, signup_date date",
    "products": "product_id long, product_name string, category string, unit_price decimal(10,2), stock_quantity int",
    "stores": "store_id long, store_name string, city string, region string",
    "orders": "order_id long, customer_id long, store_id long, order_date date, total_amount decimal(10,2)",
    "order_items": "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)",
}
WIDTHS = {"first_name": 50, "last_name": 50, "email": 100, "gender": 10, "city": 50, "product_name": 100, "category": 50, "store_name": 100, "region": 50}
_MONEY = "decimal(10,2)"


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row for each key, the greatest if they differ.  Rows without a key stay apart."""
    rest = F.struct(*[c for c in df.columns if c != key])
    rows = df.groupBy(key, F.when(F.col(key).isNull(), rest).alias("_apart")).agg(F.max(rest).alias("_row"))
    return rows.select(key, "_row.*").select(*df.columns)


def _found(df: DataFrame, column: str, parent: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` joined with the keys of a loaded table, and whether ``column`` is among them."""
    mark = f"_{column}_found"
    keys = parent.select(F.col(parent.columns[0]).alias(f"_{column}_key"), F.lit(True).alias(mark))
    return df.join(keys, F.col(column) == F.col(f"_{column}_key"), "left"), F.col(mark).isNotNull()


def _publish(name: str, rows: DataFrame, root: str, *reasons: Column) -> tuple[DataFrame, DataFrame]:
    """Write a table's rows; those with a reason are rejected.  Returns loaded and rejected rows."""
    schema = StructType.fromDDL(SCHEMAS[name])
    checked = rows.withColumn("reason", F.nullif(F.concat_ws("; ", *reasons), F.lit("")))
    out = apply_load_options(conform(checked, StructType([*schema, *StructType.fromDDL("reason string")])), WIDTHS)
    table = publish_snapshot(out.withColumn("rejected", F.col("reason").isNotNull().cast("int")), f"{root}/{name}", partition_by=["rejected"])
    return table.where("rejected = 0").select(*schema.names), table.where("rejected = 1").drop("rejected")


def load_shop(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, root: str) -> dict[str, DataFrame]:
    """Load all five tables under ``root``.  Returns them by name, and the rejects of each as ``rejected_<name>``.

    References may be missing, but not point at an unknown row.  A line is also
    rejected if its price does not fit its type.  Other values that do not fit
    become null, and texts are cut to their column's width.
    """
    done: dict[str, DataFrame] = {}

    def publish(name: str, rows: DataFrame, *reasons: Column) -> None:
        no_key = F.when(F.col(rows.columns[0]).isNull(), F.lit(f"no {rows.columns[0]}"))
        done[name], done[f"rejected_{name}"] = _publish(name, rows, root, no_key, *reasons)

    publish("customers", one_per_key(customers.select("customer_id", "first_name", "last_name", "email", F.col("join_date").alias("signup_date")), "customer_id"))
    publish("products", one_per_key(products.select("product_id", F.col("name").alias("product_name"), "category", F.col("list_price").try_cast(_MONEY).alias("unit_price")), "product_id"))
    names = orders.select(F.col("territory").alias("full_name")).dropna().distinct()
    stores = positions(names, [F.col("full_name")], "store_id").select("store_id", "full_name")
    publish("stores", stores.select("store_id", F.col("full_name").alias("store_name")))

    single = one_per_key(orders.select("order_id", "customer_id", "territory", "order_date", F.col("total_due").try_cast(_MONEY).alias("total_amount")), "order_id")
    known, customer = _found(single.join(stores, F.col("territory") == F.col("full_name"), "left"), "customer_id", done["customers"])
    publish("orders", known, F.when(F.col("customer_id").isNotNull() & ~customer, F.lit("unknown customer_id")))

    single = one_per_key(lines.select(F.col("detail_id").alias("order_item_id"), "order_id", "product_id", F.col("order_qty").alias("quantity"), F.col("unit_price").alias("price")), "order_item_id")
    known, order = _found(single, "order_id", done["orders"])
    known, product = _found(known, "product_id", done["products"])
    price = F.col("price").try_cast(_MONEY)
    publish("order_items", known.withColumn("unit_price", price), F.when(F.col("order_id").isNotNull() & ~order, F.lit("order_id not loaded")),
            F.when(F.col("product_id").isNotNull() & ~product, F.lit("unknown product_id")), F.when(F.col("price").isNotNull() & price.isNull(), F.lit("unit_price too large")))
    return done


def run_shop_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the shop's tables with their keys enforced; returns the loaded order items."""
    tables = [read_table(spark, root, name) for name in ("energy_customers", "products", "shop_orders", "order_details")]
    return load_shop(*tables, fresh_dir(spark, "shop"))["order_items"]


ORDER_ITEMS_SQL = """
WITH loaded_orders AS (
  SELECT order_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id DESC NULLS LAST) AS place FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE place = 1 AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM energy_customers WHERE customer_id IS NOT NULL)))
SELECT DISTINCT detail_id AS order_item_id, order_id, product_id, order_qty AS quantity, round(unit_price, 2)::DECIMAL(10,2) AS unit_price
FROM order_details
WHERE detail_id IS NOT NULL AND (order_id IS NULL OR order_id IN (SELECT order_id FROM loaded_orders))
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
  AND (unit_price IS NULL OR abs(round(unit_price, 2)) < 100000000)
"""
