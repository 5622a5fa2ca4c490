"""Incremental load of the monthly usage fact.

The fact is keyed by (customer, billing month).  A load returns the next
snapshot: staged rows replace fact rows of the same key only when strictly
newer, new keys are added, other rows are kept.  Only the months that are
staged are read, written anew and published; replaying the same staging gives
the same fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.operators.scd import upsert
from wattwise.sources.partitions import publish_partitions, read_partitions

KEYS = ("customer_id", "billing_month")
FACT_COLUMNS = ("customer_id", "billing_month", "usage_kwh", "cost", "last_updated_at")


def monthly_usage(bills: DataFrame) -> DataFrame:
    """Usage and cost per customer and billing month from distinct dated bills;
    the row's timestamp is the start of the day after its last bill."""
    b = bills.where(F.col("bill_date").isNotNull()).distinct()
    return b.groupBy("customer_id", F.trunc("bill_date", "month").alias("billing_month")).agg(
        F.sum("usage_kwh").cast("decimal(20,2)").alias("usage_kwh"),
        F.sum("amount").cast("decimal(20,2)").alias("cost"),
        F.date_add(F.max("bill_date"), 1).cast("timestamp_ntz").alias("last_updated_at"),
    )


def next_fact(fact: DataFrame, staged: DataFrame, literal: bool = False) -> DataFrame:
    return upsert(fact.select(*FACT_COLUMNS), staged.select(*FACT_COLUMNS), KEYS, "last_updated_at", literal)


def load_fact(staged: DataFrame, table_root: str) -> DataFrame:
    """Merge staged rows into the published fact.  Returns the whole fact."""
    spark = staged.sparkSession
    months = [r[0] for r in staged.select("billing_month").distinct().collect()]  # one row a month
    fact = read_partitions(spark, table_root, months)
    publish_partitions(staged.select(*FACT_COLUMNS) if fact is None else next_fact(fact, staged), table_root, "billing_month")
    return read_partitions(spark, table_root)
