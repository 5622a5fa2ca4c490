"""Recency / frequency / monetary scoring, value segments, campaign actions and
the main churn-value flow (cleanse -> monthly roll-up -> scores -> churn ->
segment).

Quintiles use exact distributed positions (``operators.ranking.positions``)
instead of a global ``ntile`` window, which would pull every customer into a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.ranking import with_tiles
from wattwise.plans.billing import AS_OF, churn_flags, clean_billing, customer_monthly
from wattwise.sources.sinks import materialize
from wattwise.sources.tables import read_table

# Value segments by total RFM score (3 to 15), best first.
SEGMENTS = (
    (13, 15, "VIP Loyalist"),
    (10, 12, "Potential Loyalist"),
    (7, 9, "At Risk"),
    (4, 6, "Need Attention"),
)
OTHER_SEGMENT = "Churned / Lost"

# Campaign action for each value segment.
SEGMENT_ACTIONS = {
    "VIP Loyalist": "Offer bundle deals (Gas + Electricity)",
    "Potential Loyalist": "Give reward points for early bill payment",
    "At Risk": "Send retention offers",
    "Need Attention": "Reminders for payment",
    "Churned / Lost": "Win-back campaign",
}


def rfm_base(monthly: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer: days since the last bill, number of bills, total spend."""
    return monthly.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("last_bill_date")).cast("int").alias("recency"),
        F.sum("bill_count").cast("bigint").alias("frequency"),
        F.sum("total_spent").cast("decimal(30,2)").alias("monetary_value"),
    )


def rfm_scores(base: DataFrame, tiles: int = 5, literal: bool = False, checkpoint_input: bool = True) -> DataFrame:
    """Quintile per measure from 1 (worst) to 5 (best), ties broken by
    customer id, and their sum.  ``literal`` reverses the measure orders so
    the best customers get 1."""
    r = F.col("recency")
    f = F.col("frequency")
    m = F.col("monetary_value")
    cid = F.col("customer_id").asc()
    if literal:
        orders = {"r_score": [r.asc(), cid], "f_score": [f.desc(), cid], "m_score": [m.desc(), cid]}
    else:
        orders = {"r_score": [r.desc(), cid], "f_score": [f.asc(), cid], "m_score": [m.asc(), cid]}
    scored = with_tiles(base, orders, tiles, checkpoint_input)
    return scored.select(
        "customer_id", "recency", "frequency", "monetary_value", "r_score", "f_score", "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("total_rfm_score"),
    )


def segment_of(score) -> F.Column:
    expr = None
    for lo, hi, label in SEGMENTS:
        cond = score.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select("customer_id", "total_rfm_score", segment_of(F.col("total_rfm_score")).alias("segment"))


def segment_actions(segments: DataFrame) -> DataFrame:
    """Campaign action of each customer's segment (a five-row lookup, broadcast)."""
    spark = segments.sparkSession
    playbook = spark.createDataFrame(list(SEGMENT_ACTIONS.items()), "segment string, campaign_action string")
    return segments.join(F.broadcast(playbook), "segment", "left").select("customer_id", "segment", "campaign_action")


def churn_segment(score, churned) -> F.Column:
    return (
        F.when((churned == 1) & (score <= 6), F.lit("High Churn Risk"))
        .when(churned == 1, F.lit("Possible Retention"))
        .when(score >= 12, F.lit("Loyal Customer"))
        .otherwise(F.lit("Monitor Closely"))
    )


def value_churn_segments(scores: DataFrame, flags: DataFrame) -> DataFrame:
    return scores.join(flags.select("customer_id", "is_churned"), "customer_id", "inner").select(
        "customer_id", "total_rfm_score", "is_churned",
        churn_segment(F.col("total_rfm_score"), F.col("is_churned")).alias("churn_segment"),
    )


# ---------------------------------------------------------------- jobs


def _scores(spark: SparkSession, root: str, literal: bool = False) -> DataFrame:
    bills = read_table(spark, root, "bills")
    customers = read_table(spark, root, "energy_customers")
    return rfm_scores(rfm_base(customer_monthly(clean_billing(bills, customers))), literal=literal)


def run_rfm_base(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: days since the last bill, number of bills and total spend."""
    bills = read_table(spark, root, "bills")
    customers = read_table(spark, root, "energy_customers")
    return rfm_base(customer_monthly(clean_billing(bills, customers)))


def run_rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend quintiles (1 worst to 5 best) and their sum."""
    return _scores(spark, root)


def run_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Value segment of each scored customer from the total RFM score."""
    return rfm_segments(_scores(spark, root))


def run_segment_campaign_actions(spark: SparkSession, root: str) -> DataFrame:
    """The campaign action of each scored customer's value segment."""
    return segment_actions(rfm_segments(_scores(spark, root)))


def run_customer_value_churn_segments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The main flow: each stage is materialised and registered as a session
    view (stg_billing, trf_customer_monthly, rfm_base, rfm_customer_score) so
    later SQL can read it, and the segment table is written."""
    bills = read_table(spark, root, "bills")
    customers = read_table(spark, root, "energy_customers")
    clean = materialize(clean_billing(bills, customers), "stg_billing", temp=True)
    monthly = materialize(customer_monthly(clean), "trf_customer_monthly", temp=True)
    base = materialize(rfm_base(monthly, as_of), "rfm_base", temp=True)
    scores = materialize(rfm_scores(base, checkpoint_input=False), "rfm_customer_score", temp=True)
    flags = churn_flags(customers, bills, as_of)
    return materialize(value_churn_segments(scores, flags), "churn_rfm_segments")
