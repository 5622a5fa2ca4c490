"""Approximate reports: distinct billed customers per month (HyperLogLog++)
and usage quantiles per customer class (Greenwald-Khanna sketches).

Both are mergeable sketches, aggregated partially on every task, so a hot
customer or a hot month costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.plans.quality import clean_load
from wattwise.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)


def monthly_billed_customers(bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers billed per month (relative standard deviation ``rsd``)."""
    return bills.where(F.col("bill_date").isNotNull()).groupBy(
        F.trunc("bill_date", "month").alias("month_start")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))


def usage_quantiles(readings: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate usage quantiles for the customer with most readings ('hot')
    and for everyone else ('other'); rank error about 1/accuracy."""
    top = (
        readings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("customer_id").asc()).limit(1)
        .select(F.col("customer_id").alias("_hot"))
    )
    classed = readings.join(F.broadcast(top), F.col("customer_id") == F.col("_hot"), "left").withColumn(
        "customer_class", F.when(F.col("_hot").isNotNull(), F.lit("hot")).otherwise(F.lit("other"))
    )
    q = classed.groupBy("customer_class").agg(
        F.percentile_approx("usage_kwh", list(quantiles), accuracy).alias("_q")
    )
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return q.select(
        "customer_class", F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("v"))).alias("_z")
    ).select("customer_class", F.col("_z.p").alias("p"), F.col("_z.v").cast("decimal(10,2)").alias("usage_q"))


def run_monthly_billed_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct billed customers per month."""
    return monthly_billed_customers(read_table(spark, root, "bills"))


def run_usage_quantiles_approx(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Approximate usage quantiles for the largest customer and for everyone else."""
    return usage_quantiles(clean_load(read_table(spark, root, "meter_readings"), as_of))
