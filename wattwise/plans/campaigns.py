"""Campaign evaluation: acceptances and revenue per campaign, and how many
targeted customers are still active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions import pct
from wattwise.operators.tables import sort_bounded
from wattwise.plans.billing import churn_flags, distinct_bills
from wattwise.sources.tables import read_table


def campaign_performance(offers: DataFrame) -> DataFrame:
    """Per campaign: distinct customers targeted, accepted rows, their ratio
    (accepted rows over distinct customers, so it may pass 100) and revenue
    from accepted offers.

    Distinct customers are counted by grouping (campaign, customer) first; the
    pre-aggregation also carries the per-pair acceptance counts and revenue,
    so one shuffle of at most one row per pair serves every measure.
    """
    accepted = F.col("response") == F.lit("Accepted")
    pairs = offers.groupBy("campaign_name", "customer_id").agg(
        F.count_if(accepted).alias("acc"),
        F.sum(F.when(accepted, F.col("new_bill_amount"))).alias("rev"),
    )
    per = pairs.groupBy("campaign_name").agg(
        F.count("customer_id").alias("customers_targeted"),
        F.sum("acc").alias("customers_retained"),
        F.sum("rev").alias("rev"),
    )
    return per.select(
        "campaign_name",
        F.col("customers_targeted").cast("bigint"),
        F.col("customers_retained").cast("bigint"),
        pct("customers_retained", "customers_targeted").alias("retention_rate"),
        F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(20,2)").alias("revenue_from_campaign"),
    )


def campaign_impact(offers: DataFrame, flags: DataFrame) -> DataFrame:
    """Per campaign: distinct churned and active targeted customers, and the active %."""
    pairs = offers.select("campaign_name", "customer_id").distinct()
    joined = pairs.join(flags.select("customer_id", "is_churned"), "customer_id", "inner")
    per = joined.groupBy("campaign_name").agg(
        F.count_if(F.col("is_churned") == 1).alias("churned_customers"),
        F.count_if(F.col("is_churned") == 0).alias("active_customers"),
    )
    return per.select(
        "campaign_name",
        F.col("churned_customers").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        pct("active_customers", F.col("churned_customers") + F.col("active_customers")).alias(
            "post_campaign_retention_pct"
        ),
    )


def billing_uplift(offers: DataFrame, bills: DataFrame, days: int = 90) -> DataFrame:
    """Per campaign: how the amount billed in the ``days`` from the offer on differs from that in the ``days``
    before it, on average, for customers who accepted and for the others, and the difference of the two.

    A customer's running total is looked up at the three edges of the two
    periods, so no bill is joined with an offer.  Bills are summed by day
    before they are shuffled: a customer takes part with one row a day at most.
    """
    targets = offers.groupBy("campaign_name", "customer_id").agg(
        F.min("offer_date").alias("offer_date"), F.coalesce(F.max(F.col("response") == "Accepted"), F.lit(False)).alias("accepted"))
    offered, edge = F.unix_date("offer_date"), lambda shift, weight: F.struct((F.unix_date("offer_date") + shift).alias("day"), F.lit(weight).alias("weight"))
    edges = targets.where(offered.isNotNull()).select("campaign_name", "customer_id", "accepted", F.inline(F.array(edge(-days, 1), edge(0, -2), edge(days, 1))))
    daily = distinct_bills(bills, "bill_date", "amount").dropna(subset=["bill_date", "amount"]).groupBy(
        "customer_id", F.unix_date("bill_date").alias("day")).agg(F.sum("amount").alias("amount"))
    before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    totals = edges.unionByName(daily, allowMissingColumns=True).withColumn("total", F.coalesce(F.sum("amount").over(before), F.lit(0)))
    changes = totals.where("weight IS NOT NULL").groupBy("campaign_name", "customer_id", "accepted").agg(F.sum(F.col("total") * F.col("weight")).alias("change"))
    mean = lambda who: F.try_divide(F.sum(F.when(who, F.col("change"))).cast("double"), F.count_if(who).cast("double"))
    yes = F.col("accepted")
    return changes.groupBy("campaign_name").agg(
        F.count_if(yes).alias("accepted_customers"), F.count_if(~yes).alias("other_customers"),
        mean(yes).alias("accepted_change"), mean(~yes).alias("other_change")).withColumn("uplift", F.col("accepted_change") - F.col("other_change"))


def run_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: customers targeted, acceptances, acceptance rate and revenue, best first."""
    return sort_bounded(campaign_performance(read_table(spark, root, "campaign_offers")), F.col("retention_rate").desc())


def run_campaign_churn_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: targeted customers now churned or active, and the active share."""
    flags = churn_flags(read_table(spark, root, "energy_customers"), read_table(spark, root, "bills"))
    return campaign_impact(read_table(spark, root, "campaign_offers"), flags)


def run_campaign_billing_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Change of billed revenue after each campaign's offers, accepted ones against the others."""
    return billing_uplift(read_table(spark, root, "campaign_offers"), read_table(spark, root, "bills"))


BILLING_UPLIFT_SQL = """
WITH targets AS (
  SELECT campaign_name, customer_id, min(offer_date) AS offered, coalesce(bool_or(response = 'Accepted'), false) AS accepted
  FROM campaign_offers GROUP BY ALL),
single AS (SELECT DISTINCT bill_id, customer_id, bill_date, amount FROM bills),
changes AS (
  SELECT campaign_name, t.customer_id, accepted,
         coalesce(sum(CASE WHEN bill_date >= offered THEN amount ELSE -amount END), 0)::DOUBLE AS change
  FROM targets t LEFT JOIN single b ON b.customer_id = t.customer_id AND bill_date >= offered - 90 AND bill_date < offered + 90
  WHERE offered IS NOT NULL GROUP BY ALL)
SELECT campaign_name, count(*) FILTER (accepted) AS accepted_customers, count(*) FILTER (NOT accepted) AS other_customers,
       avg(change) FILTER (accepted) AS accepted_change, avg(change) FILTER (NOT accepted) AS other_change, accepted_change - other_change AS uplift
FROM changes GROUP BY campaign_name
"""
