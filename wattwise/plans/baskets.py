"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.sources.tables import read_table


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the lift over chance.

    Pairs are formed inside each order from its distinct products and summed
    before product counts are joined, so only orders' own pairs are shuffled.
    """
    held = lines.where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = lines.select(F.count_distinct("order_id")).scalar()
    baskets = held.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    pairs = baskets.select("products", F.posexplode("products").alias("at", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    each = held.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("n"))
    count = lambda side: each.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
    return together.join(count("a"), "product_a").join(count("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs for bundle offers."""
    return bought_together(read_table(spark, root, "order_details"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     each AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_details) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN each x ON x.product_id = product_a JOIN each y ON y.product_id = product_b
"""
