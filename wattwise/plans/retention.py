"""Churn reporting and the four retention programmes.

All of them read the customer profile (``billing.customer_profile``), where
bill and payment measures are aggregated separately.  ``literal=True`` gives
the figures that joining bills and payments on the customer alone would give
(every bill paired with every payment), computed from the per-side sums and
counts instead of materialising that product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.functions import dec_ratio, double_ratio, pct, round_money
from wattwise.operators.tables import sort_bounded
from wattwise.plans.billing import AS_OF, churn_flags, customer_profile, flags_from_profile
from wattwise.sources.sinks import materialize
from wattwise.sources.tables import read_table

# Retention strategies and the action each one takes.
STRATEGY_ACTIONS = {
    "Discount Campaign": "Offer a targeted discount on the next bills",
    "Tariff Optimization": "Propose a switch to a better-suited tariff plan",
    "Feedback Loop": "Invite to a feedback survey",
    "Auto Payment Offers": "Offer automatic payment set-up",
}


def churn_by(flags: DataFrame, by: str = "tariff_plan") -> DataFrame:
    """Customers, churned customers and churn % per value of ``by`` (NULL is a group)."""
    return (
        flags.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("churn_flag") == "Y").alias("churned_customers"),
        )
        .withColumn("churn_rate_pct", pct("churned_customers", "total_customers"))
    )


def churn_by_region(profile: DataFrame, literal: bool = False) -> DataFrame:
    """Mean bill, mean payment and churn % per region for customers with both bills and payments."""
    both = profile.where((F.col("n_bills") > 0) & (F.col("n_pay") > 0))
    if literal:
        w = F.col("n_bills") * F.col("n_pay")
        agg = both.groupBy("region").agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.col("sum_bill") * F.col("n_pay")).alias("_b"),
            F.sum(w).alias("_bw"),
            F.sum(F.col("sum_paid") * F.col("n_bills")).alias("_p"),
            F.sum(w).alias("_pw"),
            F.sum(F.col("churned") * w).alias("_c"),
            F.sum(w).alias("_cw"),
        )
    else:
        agg = both.groupBy("region").agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("sum_bill").alias("_b"),
            F.sum("n_bills").alias("_bw"),
            F.sum("sum_paid").alias("_p"),
            F.sum("n_pay").alias("_pw"),
            F.sum("churned").alias("_c"),
            F.count(F.lit(1)).alias("_cw"),
        )
    return agg.select(
        "region",
        F.col("customers").cast("bigint").alias("customers"),
        dec_ratio("_b", "_bw", 2, 20).alias("avg_bill"),
        dec_ratio("_p", "_pw", 2, 20).alias("avg_payment"),
        pct("_c", "_cw").alias("churn_rate_pct"),
    )


def churn_monthly_trend(bills: DataFrame) -> DataFrame:
    """Share of last month's billed customers not billed this month.

    Distinct (customer, month) pairs are joined to the same pairs one month
    later on the full (customer, month) key, so the join is spread by customer.
    """
    active = bills.where(F.col("bill_date").isNotNull()).select(
        "customer_id", F.trunc("bill_date", "month").alias("month")
    ).distinct()
    prev = active.select("customer_id", F.add_months("month", 1).alias("month"))
    stayed = active.withColumn("_here", F.lit(1))
    lost = (
        prev.join(stayed, ["customer_id", "month"], "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("prev_customers"), F.count_if(F.col("_here").isNull()).alias("lost_customers"))
    )
    months = active.select("month").distinct()
    return lost.join(months, "month", "inner").select(
        "month",
        F.col("prev_customers").cast("bigint").alias("prev_customers"),
        F.col("lost_customers").cast("bigint").alias("lost_customers"),
        pct("lost_customers", "prev_customers").alias("churn_pct"),
    )


def recoverable(profile: DataFrame, as_of: dt.date = AS_OF, days: tuple[int, int] = (30, 180),
                literal: bool = False) -> DataFrame:
    sel = profile.where((F.col("churned") == 1) & (F.col("n_bills") > 0) & (F.col("n_pay") > 0))
    age = F.datediff(F.lit(as_of), F.col("last_bill_date"))
    paid = F.col("sum_paid") * F.col("n_bills") if literal else F.col("sum_paid")
    return sel.select(
        "customer_id", "customer_name", "last_bill_date",
        paid.cast("decimal(30,2)").alias("total_paid"),
        round_money("mean_bill").alias("avg_bill"),
        F.when(age.between(days[0], days[1]), F.lit("High Recovery Chance"))
        .otherwise(F.lit("Low Recovery Chance")).alias("recovery_chance"),
    )


def _pays_less(gap: int = 50) -> Column:
    return (F.col("n_bills") > 0) & (F.col("n_pay") > 0) & ((F.col("mean_bill") - F.col("mean_paid")) > gap)


def _long_gone(as_of: dt.date = AS_OF, days: int = 120, paid: int = 1000, literal: bool = False) -> Column:
    total = F.col("sum_paid") * F.col("n_bills") if literal else F.col("sum_paid")
    return (F.datediff(F.lit(as_of), F.col("last_bill_date")) > days) & (total > paid)


def _pays_seldom(ratio: float = 0.8) -> Column:
    return (F.col("bill_days") > 0) & (double_ratio("pay_days", "bill_days") < ratio)


def discount_targets(profile: DataFrame, gap: int = 50) -> DataFrame:
    return profile.where((F.col("churned") == 1) & _pays_less(gap)).select(
        "customer_id", "customer_name",
        round_money("mean_bill").alias("avg_bill"),
        round_money("mean_paid").alias("avg_payment"),
    )


def tariff_actions(flags: DataFrame, threshold: float = 20, top: int | None = None) -> DataFrame:
    plans = churn_by(flags, "tariff_plan").select(
        "tariff_plan", "churn_rate_pct",
        F.when(F.col("churn_rate_pct") > threshold, F.lit("Recommend Plan Switch"))
        .otherwise(F.lit("Keep Current Plan")).alias("recommendation"),
    )
    if top is not None:
        # one row per plan: a handful of rows, so the top-k is trivially bounded
        plans = plans.orderBy(F.col("churn_rate_pct").desc_nulls_last(), F.col("tariff_plan").asc()).limit(top)
    return plans


def feedback_targets(profile: DataFrame, as_of: dt.date = AS_OF, days: int = 120, paid: int = 1000,
                     literal: bool = False) -> DataFrame:
    return profile.where((F.col("churned") == 1) & _long_gone(as_of, days, paid, literal)).select("customer_id", "last_bill_date", F.col("sum_paid").cast("decimal(30,2)").alias("total_paid"))


def autopay_targets(profile: DataFrame, ratio: float = 0.8) -> DataFrame:
    return profile.where((F.col("churned") == 1) & _pays_seldom(ratio)).select(
        "customer_id", F.col("bill_days").cast("bigint"), F.col("pay_days").cast("bigint"),
        double_ratio("pay_days", "bill_days").alias("payment_ratio"),
    )


def payment_ratio(profile: DataFrame, by: tuple[str, ...] = ("region", "tariff_plan")) -> DataFrame:
    return profile.groupBy(*by).agg(
        F.sum("sum_bill").cast("decimal(30,2)").alias("total_billed"),
        F.sum("sum_paid").cast("decimal(30,2)").alias("total_paid"),
    ).withColumn(
        "payment_ratio",
        F.when(F.col("total_billed") != 0, double_ratio("total_paid", "total_billed")),
    )


def retention_actions(profile: DataFrame, as_of: dt.date = AS_OF, threshold: float = 20) -> DataFrame:
    """One list of churned customers to contact, with a row for each of the
    four programmes that selects them.  All four are decided in one pass over
    the profile."""
    plans = tariff_actions(flags_from_profile(profile), threshold).select(
        F.col("tariff_plan").alias("plan"), (F.col("recommendation") == "Recommend Plan Switch").alias("switch"))
    # customers without a plan form a plan group of their own
    lost = profile.where(F.col("churned") == 1).join(plans, F.col("tariff_plan").eqNullSafe(F.col("plan")), "left")
    chosen = {"Discount Campaign": _pays_less(), "Tariff Optimization": F.col("switch"), "Feedback Loop": _long_gone(as_of), "Auto Payment Offers": _pays_seldom()}
    rows = F.array(*[F.when(who, F.struct(F.lit(name).alias("strategy"), F.lit(STRATEGY_ACTIONS[name]).alias("action"))) for name, who in chosen.items()])
    return lost.select("customer_id", "customer_name", F.inline(F.array_compact(rows)))


def strategy_summary(actions: DataFrame) -> DataFrame:
    return actions.select("strategy", "customer_id").distinct().groupBy("strategy").agg(
        F.count(F.lit(1)).alias("target_customers")
    )


# ---------------------------------------------------------------- jobs


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return customer_profile(
        read_table(spark, root, "energy_customers"), read_table(spark, root, "bills"),
        read_table(spark, root, "payments"),
    )


def _flags(spark: SparkSession, root: str) -> DataFrame:
    return churn_flags(read_table(spark, root, "energy_customers"), read_table(spark, root, "bills"))


def run_customer_360_profile(spark: SparkSession, root: str) -> DataFrame:
    """The per-customer profile every retention programme reads."""
    return _profile(spark, root)


def run_churn_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Customers, churned customers and churn percentage per tariff plan, highest churn first."""
    return sort_bounded(churn_by(_flags(spark, root), "tariff_plan"), F.col("churn_rate_pct").desc())


def run_churn_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean bill, mean payment and churn percentage per region for customers with bills and payments."""
    return churn_by_region(_profile(spark, root))


def run_churn_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's previously billed customers who were not billed in the month."""
    return churn_monthly_trend(read_table(spark, root, "bills"))


def run_recoverable_customers(spark: SparkSession, root: str) -> DataFrame:
    """Churned customers with bills and payments and their recovery chance from the bill's age."""
    return recoverable(_profile(spark, root))


def run_discount_targets(spark: SparkSession, root: str) -> DataFrame:
    """Churned customers whose mean bill exceeds their mean payment by more than 50."""
    return discount_targets(_profile(spark, root))


def run_tariff_actions(spark: SparkSession, root: str) -> DataFrame:
    """Plan-switch recommendation for every tariff plan above the churn threshold."""
    return tariff_actions(_flags(spark, root))


def run_feedback_targets(spark: SparkSession, root: str) -> DataFrame:
    """Churned customers unbilled for over 120 days who paid more than 1000 in all."""
    return feedback_targets(_profile(spark, root))


def run_autopay_targets(spark: SparkSession, root: str) -> DataFrame:
    """Churned customers who paid on fewer than 80% of their billing dates."""
    return autopay_targets(_profile(spark, root))


def run_payment_ratio_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Total paid over total billed per region and tariff plan."""
    return payment_ratio(_profile(spark, root))


def run_retention_action_list(spark: SparkSession, root: str) -> DataFrame:
    """Builds the action list and writes the retention action table."""
    profile = materialize(_profile(spark, root), "customer_profile")
    return materialize(retention_actions(profile), "retention_actions")


def run_retention_strategy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct target customers per retention strategy."""
    return strategy_summary(run_retention_action_list(spark, root))




def unallocated_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Payments that cannot be matched to a bill, per month and channel:
    those with no bill id and those whose bill id is unknown to billing.

    Known bill ids are de-duplicated and joined on the bill id (unique per
    bill, so no key is hot); the channel is compared trimmed and lower-cased.
    """
    known = bills.select("bill_id").where(F.col("bill_id").isNotNull()).distinct().withColumn("_known", F.lit(1))
    p = payments.join(known, "bill_id", "left")
    no_bill = F.col("bill_id").isNull()
    unknown = F.col("bill_id").isNotNull() & F.col("_known").isNull()
    return (
        p.where(no_bill | unknown)
        .groupBy(F.trunc("payment_date", "month").alias("month_start"),
                 F.lower(F.trim("channel")).alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(no_bill).alias("without_bill"),
            F.count_if(unknown).alias("unknown_bill"),
            F.sum("amount").cast("decimal(20,2)").alias("amount"),
        )
        .select("month_start", "channel", F.col("payments").cast("bigint"), F.col("without_bill").cast("bigint"),
                F.col("unknown_bill").cast("bigint"), "amount")
    )


def run_unallocated_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments without a bill or with an unknown bill, per month and channel."""
    return unallocated_payments(read_table(spark, root, "payments"), read_table(spark, root, "bills"))
