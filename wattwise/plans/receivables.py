"""Debts by age, and revenue under the tariff plan in force on the bill date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.plans.billing import distinct_bills
from wattwise.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)
AGES = {"due_0_30": (None, 30), "due_31_60": (31, 60), "due_61_90": (61, 90), "due_over_90": (91, None)}


def receivables_ageing(bills: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer, open amounts of unpaid bills after part payments, summed by
    the debt's age in days.  An overpaid bill does not reduce another one."""
    known = lambda date: F.col(date).isNull() | (F.col(date) <= F.lit(as_of))
    unpaid = distinct_bills(bills.where(~F.col("paid") & known("bill_date")), "bill_date", "amount")
    received = payments.where(F.col("bill_id").isNotNull() & known("payment_date")).groupBy("bill_id").agg(F.sum("amount").alias("received"))
    zero = F.lit(0)
    debts = unpaid.join(received, "bill_id", "left").select(
        "customer_id", F.datediff(F.lit(as_of), "bill_date").alias("age"),
        (F.coalesce("amount", zero) - F.coalesce("received", zero)).alias("due")).where("due > 0")

    def due(when=None):
        return F.coalesce(F.sum("due" if when is None else F.when(when, F.col("due"))), zero).cast("decimal(30,2)")

    within = {name: (F.lit(True) if low is None else F.col("age") >= low) & (F.lit(True) if high is None else F.col("age") <= high)
              for name, (low, high) in AGES.items()}
    return debts.groupBy("customer_id").agg(
        F.count("*").alias("open_bills"), *[due(F.col("age").isNotNull() & w).alias(name) for name, w in within.items()],
        due(F.col("age").isNull()).alias("due_undated"), due().alias("total_due"))


def revenue_by_plan(bills: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly bills, customers and revenue by the plan that the customer's
    dimension version had on the bill date; NULL where there is none.

    A customer's versions travel as one array, so each bill meets one row and
    counts once, however many versions overlap.
    """
    version = F.struct("start_date", "customer_key", "end_date", "plan_type")
    versions = dim.groupBy("customer_id").agg(F.collect_list(version).alias("versions"))
    dated = distinct_bills(bills.where("bill_date IS NOT NULL"), "bill_date", "amount")
    in_force = F.array_max(F.filter("versions", lambda v: F.col("bill_date").between(v["start_date"], v["end_date"])))
    by_customer = dated.join(versions, "customer_id", "left").groupBy(
        F.trunc("bill_date", "month").alias("month_start"), in_force["plan_type"].alias("plan_type"), "customer_id").agg(
        F.count("*").alias("bills"), F.sum("amount").alias("revenue"))
    return by_customer.groupBy("month_start", "plan_type").agg(
        F.sum("bills").alias("bills"), F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def run_receivables_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Open debts per customer by age, for collection."""
    return receivables_ageing(read_table(spark, root, "bills"), read_table(spark, root, "payments"))


def run_revenue_by_plan_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per tariff plan held on the bill date."""
    return revenue_by_plan(read_table(spark, root, "bills"), read_table(spark, root, "customer_dim"))


RECEIVABLES_AGEING_SQL = """
WITH debts AS (
  SELECT b.customer_id, DATE '2025-01-01' - b.bill_date AS age, coalesce(b.amount, 0) - coalesce(p.received, 0) AS due
  FROM (SELECT DISTINCT * FROM bills) b
  LEFT JOIN (SELECT bill_id, sum(amount) AS received FROM payments
             WHERE payment_date IS NULL OR payment_date <= DATE '2025-01-01' GROUP BY 1) p USING (bill_id)
  WHERE b.paid = false AND (b.bill_date IS NULL OR b.bill_date <= DATE '2025-01-01'))
SELECT customer_id, count(*) AS open_bills,
       coalesce(sum(due) FILTER (age <= 30), 0)::DECIMAL(30,2) AS due_0_30,
       coalesce(sum(due) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(30,2) AS due_31_60,
       coalesce(sum(due) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(30,2) AS due_61_90,
       coalesce(sum(due) FILTER (age > 90), 0)::DECIMAL(30,2) AS due_over_90,
       coalesce(sum(due) FILTER (age IS NULL), 0)::DECIMAL(30,2) AS due_undated,
       sum(due)::DECIMAL(30,2) AS total_due
FROM debts WHERE due > 0 GROUP BY 1
"""

REVENUE_BY_PLAN_IN_FORCE_SQL = """
WITH placed AS (
  SELECT b.*, v.plan_type, row_number() OVER (PARTITION BY b.bill_id ORDER BY v.start_date DESC NULLS LAST, v.customer_key DESC) AS nth
  FROM (SELECT DISTINCT * FROM bills WHERE bill_date IS NOT NULL) b
  LEFT JOIN customer_dim v ON v.customer_id = b.customer_id AND b.bill_date BETWEEN v.start_date AND v.end_date)
SELECT date_trunc('month', bill_date)::DATE AS month_start, plan_type, count(*) AS bills,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue
FROM placed WHERE nth = 1 GROUP BY 1, 2
"""
