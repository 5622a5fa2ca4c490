"""The shop's business calendar and business days from order to shipment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.calendar import DEFAULT_HOLIDAYS, calendar, with_business_days
from wattwise.sources.tables import read_table


def order_calendar(orders: DataFrame, holidays=DEFAULT_HOLIDAYS) -> DataFrame:
    """Calendar spanning the earliest to the latest order or ship date."""
    bounds = orders.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("_lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("_hi"),
    )
    return calendar(orders.sparkSession, F.col("_lo"), F.col("_hi"), holidays, bounds=bounds)


def order_business_days(orders: DataFrame, cal: DataFrame, year: int = 2024) -> DataFrame:
    """Business days from order date to ship date for orders of one year.

    The year is applied as a date range so that it reaches the parquet scan
    as pushed filters (and prunes date-partitioned layouts)."""
    in_year = orders.where(
        (F.col("order_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("order_date") < F.lit(dt.date(year + 1, 1, 1)))
    ).select("order_id", "order_date", "ship_date")
    return with_business_days(in_year, "order_date", "ship_date", cal).select(
        "order_id", "order_date", "ship_date", "business_days"
    )


def run_business_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over every order and ship date with weekend and holiday flags."""
    return order_calendar(read_table(spark, root, "shop_orders"))


def run_order_business_days(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Business days from order to ship date for the orders of one year."""
    orders = read_table(spark, root, "shop_orders")
    return order_business_days(orders, order_calendar(orders), year)
