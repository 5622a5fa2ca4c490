"""Billing: cleansing, monthly roll-up, per-customer activity, churn flags and
the customer profile that the retention programmes read.

Scale notes.  Bills are the second-largest fact and customers are skewed (one
commercial account is very large).  Every per-customer measure is aggregated
on the bills side first (partial aggregation combines the hot customer's rows
map-side) and only then joined to the customer master, so no join fans out
and no aggregation runs over a joined, multiplied frame.  Joins to the master
are left to adaptive execution, which broadcasts it only when its measured
size is under the broadcast threshold and otherwise splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.functions import full_name
from wattwise.sources.sinks import materialize
from wattwise.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)


def distinct_bills(bills: DataFrame, *cols: str) -> DataFrame:
    """Raw bills with exact repeated rows collapsed to one, keeping the bill
    id, the customer and ``cols`` (all columns when none are named).  Rows
    with the same bill id are copies, so this equals collapsing whole rows
    while letting the scan read only the named columns."""
    if not cols:
        return bills.distinct()
    keep = ["bill_id", "customer_id"] + [c for c in cols if c not in ("bill_id", "customer_id")]
    return bills.select(*keep).distinct()


def clean_billing(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed bills: known customers and dated bills only; NULL amount -> 0,
    energy type trimmed and upper-cased, negative usage -> NULL, the customer's
    state trimmed with empty -> NULL.  Repeated rows stay repeated."""
    cust = customers.select("customer_id", "state")
    return (
        bills.where(F.col("bill_date").isNotNull()).join(cust, "customer_id")
        .select(
            "bill_id",
            "customer_id",
            "bill_date",
            F.upper(F.trim("energy_type")).alias("energy_type"),
            F.when(F.col("usage_kwh") < 0, F.lit(None)).otherwise(F.col("usage_kwh")).cast("decimal(10,2)").alias("usage_kwh"),
            F.coalesce("amount", F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("amount"),
            "paid",
            F.nullif(F.trim("state"), F.lit("")).alias("state"),
        )
    )


def customer_monthly(clean: DataFrame) -> DataFrame:
    """Per customer and calendar month: total spent, distinct bills, usage, last bill date.

    The cleansed rows are hash-partitioned once, on the bill.  Repeated rows
    are dropped and first sums made there, so only one row per task, customer
    and month moves on, however many bills a customer has.
    """
    return (
        clean.withColumn("month", F.trunc("bill_date", "month")).repartition("bill_id").distinct()
        .groupBy("customer_id", "month")
        .agg(
            F.sum("amount").alias("total_spent"),
            F.count_distinct("bill_id").alias("bill_count"),
            F.sum("usage_kwh").alias("total_usage"),
            F.max("bill_date").alias("last_bill_date"),
        )
    )


def customer_activity(customers: DataFrame, bills: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per customer of the master, billed or not: last bill, bills, revenue,
    missed payments, mean bill and mean usage over the raw (de-duplicated)
    bills.  ``carry`` names master columns to keep beside them."""
    per_customer = (
        distinct_bills(bills, "bill_date", "amount", "paid", "usage_kwh")
        .groupBy("customer_id")
        .agg(
            F.max("bill_date").alias("last_bill_date"),
            F.count("bill_id").alias("total_bills"),  # a row for each bill by now
            F.sum("amount").alias("total_revenue"),
            F.count_if(F.col("paid") == F.lit(False)).alias("missed_payments"),
            F.avg(F.col("amount").cast("double")).alias("avg_bill_amount"),
            F.avg(F.col("usage_kwh").cast("double")).alias("avg_usage_kwh"),
        )
    )
    return (
        customers.select("customer_id", *carry)
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            *carry,
            "last_bill_date",
            F.coalesce("total_bills", F.lit(0)).cast("bigint").alias("total_bills"),
            F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
            F.coalesce("missed_payments", F.lit(0)).cast("bigint").alias("missed_payments"),
            F.col("avg_bill_amount").cast("double").alias("avg_bill_amount"),
            F.col("avg_usage_kwh").cast("double").alias("avg_usage_kwh"),
        )
    )


def churn_rule(last_bill_date, missed_payments, as_of: dt.date = AS_OF, days: int = 90, missed: int = 2):
    """1 when the last bill is more than ``days`` old at ``as_of`` or ``missed``
    or more bills are unpaid, else 0; a customer never billed is 0."""
    return (
        F.when(F.datediff(F.lit(as_of), last_bill_date) > days, F.lit(1))
        .when(F.coalesce(missed_payments, F.lit(0)) >= missed, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def churn_flags(customers: DataFrame, bills: DataFrame, as_of: dt.date = AS_OF,
                days: int = 90, missed: int = 2) -> DataFrame:
    """Churned (1) when the last bill is more than ``days`` old at ``as_of`` or
    ``missed`` or more bills are unpaid; customers never billed are not churned."""
    act = customer_activity(customers, bills, carry=("tariff_plan",))
    is_churned = churn_rule(F.col("last_bill_date"), F.col("missed_payments"), as_of, days, missed)
    return (
        act.withColumn("is_churned", is_churned)
        .select(
            "customer_id",
            "is_churned",
            F.when(F.col("is_churned") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("churn_flag"),
            "tariff_plan",
            "last_bill_date",
            "total_bills",
        )
    )


def customer_profile(customers: DataFrame, bills: DataFrame, payments: DataFrame,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """One row per customer of the master: plan, region, churn flag, and bill
    and payment measures aggregated *separately* and then joined, so neither
    side is multiplied by the other.

    Distinct days are counted by grouping on (customer, day) first, so no
    ``Expand`` of several distinct aggregates is needed.  The churn flag is
    derived from the same bill aggregate (last bill date and unpaid bills), so
    bills are scanned and shuffled once.
    """
    # one exchange on (customer, day) serves both the de-duplication and the
    # per-day sums; the day in the key spreads the largest customer
    bill_days = (
        distinct_bills(bills.repartition("customer_id", "bill_date"), "bill_date", "amount", "paid")
        .groupBy("customer_id", "bill_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("s"),
            F.count("amount").alias("n_amt"),
            F.count_if(F.col("paid") == F.lit(False)).alias("unpaid"),
        )
    )
    bill_side = bill_days.groupBy("customer_id").agg(
        F.sum("n").alias("n_bills"),
        F.sum("s").cast("decimal(30,2)").alias("sum_bill"),
        F.sum("n_amt").alias("n_bill_amounts"),
        F.max("bill_date").alias("last_bill_date"),
        F.count("bill_date").alias("bill_days"),
        F.sum("unpaid").alias("missed_payments"),
    )
    pay_days = payments.groupBy("customer_id", "payment_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"),
        F.count("amount").alias("n_amt"),
    )
    pay_side = pay_days.groupBy("customer_id").agg(
        F.sum("n").alias("n_pay"),
        F.sum("s").cast("decimal(30,2)").alias("sum_paid"),
        F.sum("n_amt").alias("n_pay_amounts"),
        F.count("payment_date").alias("pay_days"),
    )
    return (
        customers.select(
            "customer_id", "first_name", "last_name", "tariff_plan", "region",
            full_name("first_name", "last_name").alias("customer_name"),
        )
        .join(bill_side, "customer_id", "left")
        .withColumn("churned", churn_rule(F.col("last_bill_date"), F.col("missed_payments"), as_of))
        .join(pay_side, "customer_id", "left")
        .select(
            "customer_id", "customer_name", "tariff_plan", "region", "churned",
            F.coalesce("n_bills", F.lit(0)).cast("bigint").alias("n_bills"),
            "sum_bill",
            F.try_divide(F.col("sum_bill").cast("decimal(30,4)"), F.col("n_bill_amounts").cast("decimal(20,0)")).alias("mean_bill"),
            "last_bill_date",
            F.coalesce("bill_days", F.lit(0)).cast("bigint").alias("bill_days"),
            F.coalesce("n_pay", F.lit(0)).cast("bigint").alias("n_pay"),
            "sum_paid",
            F.try_divide(F.col("sum_paid").cast("decimal(30,4)"), F.col("n_pay_amounts").cast("decimal(20,0)")).alias("mean_paid"),
            F.coalesce("pay_days", F.lit(0)).cast("bigint").alias("pay_days"),
            F.coalesce("missed_payments", F.lit(0)).cast("bigint").alias("missed_payments"),
        )
    )


def flags_from_profile(profile: DataFrame) -> DataFrame:
    """The churn flag table (customer, flag, plan) read off the profile."""
    return profile.select(
        "customer_id", F.col("churned").alias("is_churned"),
        F.when(F.col("churned") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("churn_flag"),
        "tariff_plan", "last_bill_date", F.col("n_bills").alias("total_bills"),
    )


# ---------------------------------------------------------------- jobs


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def run_bills_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Cleanse raw bills and write them to the staging billing table."""
    bills, customers = _read(spark, root, "bills", "energy_customers")
    return materialize(clean_billing(bills, customers), "stg_billing")


def run_customer_monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: spend, distinct bills, usage and last bill date from cleansed bills."""
    bills, customers = _read(spark, root, "bills", "energy_customers")
    return customer_monthly(clean_billing(bills, customers))


def run_customer_billing_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer of the master, billed or not: last bill, bills, revenue, unpaid bills, mean bill and usage."""
    bills, customers = _read(spark, root, "bills", "energy_customers")
    return customer_activity(customers, bills)


def run_churn_flags(spark: SparkSession, root: str) -> DataFrame:
    """Churn flag per customer: unbilled for more than 90 days, or two or more unpaid bills."""
    bills, customers = _read(spark, root, "bills", "energy_customers")
    return churn_flags(customers, bills)
