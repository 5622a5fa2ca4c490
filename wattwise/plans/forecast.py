"""Which billed customers will not be billed again soon, learned from the past.

Time before the cut-off is cut into periods as long as the forecast looks ahead.
The end of each period serves as a cut-off of its own: what was known by then,
and whether the customer was billed in the period after it, make one training
row.  So the model learns only from outcomes that were known at the cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.functions import pct
from wattwise.plans.billing import distinct_bills
from wattwise.sources.sinks import materialize
from wattwise.sources.tables import read_table

CUTOFF = dt.date(2024, 10, 1)
DAYS = 90
PAST_CUTOFFS = 8
FEATURES = ("billing_days", "recent_billing_days", "days_since_bill", "days_between_bills", "mean_amount", "paid_share", "days_since_payment")


def _by_period(rows: DataFrame, date: str, cutoff: dt.date, days: int, *sums: Column) -> DataFrame:
    """Per customer and period: the first and last age in days at the cut-off, and ``sums``.  Period 0 ends
    the day before the cut-off, period -1 begins with it."""
    aged = rows.where(F.col(date).isNotNull()).withColumn("age", F.datediff(F.lit(cutoff), date))
    period = F.floor((F.col("age") - 1) / days).cast("int").alias("period")
    return aged.groupBy("customer_id", period).agg(F.min("age").alias("last"), F.max("age").alias("first"), *sums)


def _known_by(periods: DataFrame, past: int, *totals: Column) -> DataFrame:
    """Totals per customer over all periods before each of the cut-offs 0 (the latest) to ``past``."""
    cutoffs = F.explode(F.sequence(F.lit(0), F.least("period", F.lit(past)))).alias("cutoff")
    return periods.where("period >= 0").select("*", cutoffs).groupBy("customer_id", "cutoff").agg(*totals)


def cutoff_rows(bills: DataFrame, payments: DataFrame, cutoff: dt.date = CUTOFF, days: int = DAYS, past: int = PAST_CUTOFFS) -> DataFrame:
    """One row per customer and cut-off (0: ``cutoff`` itself, 1: ``days`` before it, and so on) for customers
    billed in the period before it, with the features known by then, and ``lapsed``: 1 if not billed in the period after it."""
    dated = distinct_bills(bills, "bill_date", "amount")
    billed = _by_period(dated, "bill_date", cutoff, days, F.countDistinct("bill_date").alias("n_days"), F.count("*").alias("n"), F.sum("amount").alias("amount"))
    billed = materialize(billed.where("period >= -1"), "billing_periods")
    here = F.col("period") == F.col("cutoff")
    known = _known_by(billed, past, F.sum("n_days").alias("n_days"), F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.min("last").alias("last"),
                      F.max("first").alias("first"), F.sum(F.when(here, F.col("n_days"))).alias("recent")).where("recent > 0")
    paid = _known_by(_by_period(payments, "payment_date", cutoff, days, F.sum("amount").alias("paid")), past,
                     F.sum("paid").alias("paid"), F.min("last").alias("last_paid"))
    after = billed.select("customer_id", (F.col("period") + 1).alias("cutoff"), F.lit(0).alias("lapsed"))
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    at = F.col("cutoff") * days  # age of the cut-off itself
    log = lambda c: F.log1p(F.greatest(c, F.lit(0.0)))
    return known.join(paid, ["customer_id", "cutoff"], "left").join(after, ["customer_id", "cutoff"], "left").select(
        "customer_id", "cutoff", F.coalesce("lapsed", F.lit(1)).alias("lapsed"),
        log(number("n_days")).alias("billing_days"), log(number("recent")).alias("recent_billing_days"),
        log((F.col("last") - at).cast("double")).alias("days_since_bill"),
        log((F.col("first") - at) / F.col("n_days")).alias("days_between_bills"),
        log(number("amount") / F.col("n")).alias("mean_amount"),
        F.least(F.lit(2.0), F.greatest(F.lit(0.0), F.coalesce(F.try_divide(number("paid"), number("amount")), F.lit(0.0)))).alias("paid_share"),
        log(F.coalesce((F.col("last_paid") - at).cast("double"), F.lit(3650.0))).alias("days_since_payment"))


def lapse_forecast(bills: DataFrame, payments: DataFrame, cutoff: dt.date = CUTOFF, days: int = DAYS) -> DataFrame:
    """Per customer billed in the ``days`` before ``cutoff``: the chance of not being billed in the ``days`` from
    then on, and what happened.  Without any earlier period to learn from, the chance is one half."""
    rows = materialize(cutoff_rows(bills, payments, cutoff, days), "cutoff_rows")
    past = rows.where("cutoff > 0")
    chance = F.lit(0.5)
    if not past.isEmpty():
        data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past)
        model = LogisticRegression(labelCol="lapsed", regParam=0.001, maxIter=100).fit(data)
        score = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-score))
    return rows.where("cutoff = 0").select("customer_id", chance.alias("churn_probability"), "lapsed")


def forecast_by_band(forecast: DataFrame, bands: int = 10) -> DataFrame:
    """Forecast against outcome: customers by band of probability, how many were expected to lapse and how many did."""
    band = F.least(F.floor(F.col("churn_probability") * bands), F.lit(bands - 1))
    grouped = forecast.groupBy(band.cast("int").alias("band")).agg(
        F.count("*").alias("customers"), F.sum("churn_probability").alias("expected"), F.sum("lapsed").alias("lapsed"))
    return grouped.select((F.col("band") / bands).alias("from_probability"), "customers", F.round("expected", 1).alias("expected_lapsed"),
                          "lapsed", pct("lapsed", "customers").alias("lapsed_pct"))


def run_churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each currently billed customer lapses in the next 90 days, beside the outcome."""
    return lapse_forecast(read_table(spark, root, "bills"), read_table(spark, root, "payments"))


def run_churn_forecast_by_band(spark: SparkSession, root: str) -> DataFrame:
    """How well the forecast held, by band of probability."""
    return forecast_by_band(run_churn_forecast(spark, root))
