"""Time intelligence and balances over bills and meter readings.

Period windows (month-over-month, year-to-date, rolling means) run over one
row per month or per day after aggregation, so a window without a partition
key holds at most a few thousand rows.  Per-customer running balances are
split by (customer, month): each month's running total starts from the sum
of the customer's earlier months, so even a customer with a third of all
bills is spread over as many tasks as it has months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions import pct
from wattwise.operators.tables import sort_bounded
from wattwise.sources.tables import read_table

GRAINS = {"month": "month", "quarter": "quarter", "year": "year"}


def dated_bills(bills: DataFrame, *cols: str) -> DataFrame:
    """Distinct bill rows that carry a bill date, keeping the bill id, the
    date and ``cols``.  Rows with the same bill id are copies, so collapsing
    the id with just the needed columns equals collapsing whole rows, and the
    scan reads only those columns."""
    keep = ["bill_id", "bill_date"] + [c for c in cols if c not in ("bill_id", "bill_date")]
    return bills.where(F.col("bill_date").isNotNull()).select(*keep).distinct()


def period_start(date: str | Column, grain: str = "month") -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, GRAINS[grain])


def monthly_revenue(bills: DataFrame) -> DataFrame:
    """Revenue per month with the month's first and last day (0 when every amount is NULL)."""
    m = dated_bills(bills, "amount").groupBy(period_start("bill_date").alias("month_start")).agg(
        F.sum("amount").alias("revenue")
    )
    return m.select(
        "month_start", F.last_day("month_start").alias("month_end"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def period_growth(totals: DataFrame, period: str, value: str, by: tuple[str, ...] = (),
                  prev_name: str = "prev", with_pct: bool = True) -> DataFrame:
    """Previous observed period's value, the change and the % change.

    The lag steps over periods present in the data, not calendar periods.
    """
    w = Window.partitionBy(*by).orderBy(period) if by else Window.orderBy(period)
    out = totals.withColumn(prev_name, F.lag(value).over(w)).withColumn(
        "change", F.col(value) - F.col(prev_name)
    )
    if with_pct:
        out = out.withColumn("pct_change", pct("change", prev_name))
    return out


def revenue_month_over_month(bills: DataFrame) -> DataFrame:
    m = monthly_revenue(bills).select("month_start", "revenue")
    out = period_growth(m, "month_start", "revenue", prev_name="prev_revenue")
    return out.select(
        "month_start", "revenue", F.col("prev_revenue").cast("decimal(20,2)"),
        F.col("change").cast("decimal(21,2)"), "pct_change",
    )


def customer_month_over_month(bills: DataFrame) -> DataFrame:
    # repeated rows meet on their bill; sums are made there before customers' rows meet
    m = (
        bills.where(F.col("bill_date").isNotNull()).select("bill_id", "bill_date", "customer_id", "amount")
        .withColumn("month_start", period_start("bill_date")).repartition("bill_id").distinct()
        .groupBy("customer_id", "month_start").agg(F.sum("amount").cast("decimal(20,2)").alias("spend"))
    )
    out = period_growth(m, "month_start", "spend", by=("customer_id",), prev_name="prev_spend")
    return out.select(
        "customer_id", "month_start", "spend", F.col("prev_spend").cast("decimal(20,2)"),
        F.col("change").cast("decimal(21,2)"), "pct_change",
    )


def to_date_total(totals: DataFrame, period: str, value: str, reset: str = "year", name: str = "to_date") -> DataFrame:
    """Cumulative total that restarts every ``reset`` (year or quarter)."""
    w = Window.partitionBy(period_start(period, reset)).orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return totals.withColumn(name, F.sum(value).over(w).cast("decimal(30,2)"))


def revenue_year_to_date(bills: DataFrame) -> DataFrame:
    m = monthly_revenue(bills).select("month_start", "revenue")
    return to_date_total(m, "month_start", "revenue", "year", "ytd_revenue")


def revenue_quarter_to_date(bills: DataFrame) -> DataFrame:
    m = monthly_revenue(bills).select("month_start", "revenue")
    return to_date_total(m, "month_start", "revenue", "quarter", "qtd_revenue")


def revenue_prior_year_to_date(bills: DataFrame, literal: bool = False) -> DataFrame:
    """Year-to-date revenue beside the previous year's at the same month.

    The previous year's figure sums that year's months up to the same month
    of year (months without bills count 0); it is NULL when that year has no
    bills up to then.  ``literal`` gives the previous observed month's
    year-to-date within the same year instead.
    """
    m = monthly_revenue(bills).select("month_start", "revenue")
    ytd = to_date_total(m, "month_start", "revenue", "year", "ytd_revenue")
    if literal:
        w = Window.partitionBy(F.year("month_start")).orderBy("month_start")
        return ytd.select("month_start", "ytd_revenue", F.lag("ytd_revenue").over(w).alias("prev_ytd_revenue"))
    cur = ytd.select("month_start", "ytd_revenue", F.year("month_start").alias("y"), F.month("month_start").alias("moy"))
    prev = m.select(F.year("month_start").alias("py"), F.month("month_start").alias("pmoy"), F.col("revenue").alias("prev_rev"))
    joined = cur.join(prev, (prev.py == cur.y - 1) & (prev.pmoy <= cur.moy), "left")
    return joined.groupBy("month_start", "ytd_revenue").agg(
        F.sum("prev_rev").cast("decimal(30,2)").alias("prev_ytd_revenue")
    )


def revenue_year_over_year(bills: DataFrame) -> DataFrame:
    m = monthly_revenue(bills).select("month_start", "revenue")
    prev = m.select(F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("prev_year_revenue"))
    out = m.join(prev, "month_start", "left").withColumn("change", F.col("revenue") - F.col("prev_year_revenue"))
    return out.select(
        "month_start", "revenue", F.col("prev_year_revenue").cast("decimal(20,2)"),
        F.col("change").cast("decimal(21,2)"), pct("change", "prev_year_revenue").alias("pct_change"),
    )


def period_totals(df: DataFrame, date: str, values: dict[str, Column], grain: str = "month",
                  by: tuple[str, ...] = (), name: str = "period_start") -> DataFrame:
    """Sums per period (and optional keys)."""
    return df.groupBy(period_start(date, grain).alias(name), *by).agg(
        *[v.alias(k) for k, v in values.items()]
    )


def seasonal_usage(bills: DataFrame) -> DataFrame:
    b = dated_bills(bills, "energy_type", "usage_kwh", "amount").withColumn(
        "energy_type", F.upper(F.trim("energy_type")))
    return period_totals(
        b, "bill_date",
        {
            "total_usage": F.sum(F.when(F.col("usage_kwh") >= 0, F.col("usage_kwh"))).cast("decimal(20,2)"),
            "total_revenue": F.sum("amount").cast("decimal(20,2)"),
        },
        grain="quarter", by=("energy_type",), name="quarter_start",
    )


def rolling_average(daily: DataFrame, date: str, value: str, n: int = 7, name: str = "rolling_avg") -> DataFrame:
    """Mean of ``value`` over the row and the n-1 previous rows present (no gap filling)."""
    w = Window.orderBy(date).rowsBetween(-(n - 1), Window.currentRow)
    return daily.withColumn(name, F.avg(F.col(value).cast("double")).over(w))


def daily_usage_rolling_average(readings: DataFrame) -> DataFrame:
    daily = readings.groupBy(F.col("meter_reading_date").alias("reading_date")).agg(
        F.sum("usage_kwh").cast("decimal(20,2)").alias("daily_usage")
    )
    return rolling_average(daily, "reading_date", "daily_usage", 7, "rolling_avg_7")


def active_customer_trend(bills: DataFrame) -> DataFrame:
    pairs = bills.where(F.col("bill_date").isNotNull()).select(
        "customer_id", period_start("bill_date").alias("month_start")).distinct()
    m = pairs.groupBy("month_start").agg(F.count("customer_id").alias("active_customers"))
    w = Window.orderBy("month_start")
    out = m.withColumn("prev_active", F.lag("active_customers").over(w))
    return out.select(
        "month_start", F.col("active_customers").cast("bigint"), F.col("prev_active").cast("bigint"),
        pct(F.col("active_customers") - F.col("prev_active"), "prev_active").alias("retention_rate"),
    )


def billing_accuracy(bills: DataFrame, payments: DataFrame, grace: int = 30) -> DataFrame:
    """Per month: bills, bills not paid within ``grace`` days, rebills (bills
    repeating a customer and date that are not its lowest bill id), and rates."""
    # one exchange on (customer, day) serves the de-duplication and the
    # lowest bill id of each customer and day (a window over one day's bills)
    b = (
        bills.where(F.col("bill_date").isNotNull()).select("bill_id", "customer_id", "bill_date")
        .repartition("customer_id", "bill_date").distinct()
        .withColumn("first_bill_id", F.min("bill_id").over(Window.partitionBy("customer_id", "bill_date")))
    )
    first_pay = payments.where(F.col("bill_id").isNotNull()).groupBy("bill_id").agg(
        F.min("payment_date").alias("first_payment")
    )
    x = b.join(first_pay, "bill_id", "left")
    late = F.col("first_payment").isNull() | (F.col("first_payment") > F.date_add("bill_date", grace))
    # after the de-duplication each bill id is one row (rows sharing a bill id are copies)
    per = x.groupBy(period_start("bill_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(late).alias("late_bills"),
        F.count_if(F.col("bill_id") != F.col("first_bill_id")).alias("rebills"),
    )
    return per.select(
        "month_start", F.col("bills").cast("bigint"), F.col("late_bills").cast("bigint"),
        F.col("rebills").cast("bigint"), pct("late_bills", "bills").alias("late_pct"),
        pct("rebills", "bills").alias("rebill_pct"),
    )


def _earlier(totals: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Adds ``before``: the customer's total over earlier periods, and
    ``first_period``.  One row per customer and period (a day or a month), so
    the per-customer window is small even for the largest customer."""
    w = Window.partitionBy(key).orderBy(period)
    return totals.withColumn(
        "before", F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("first_period", F.min(period).over(Window.partitionBy(key)))


def running_balance(bills: DataFrame, key: str = "customer_id", date: str = "bill_date",
                    amount: str = "amount", tiebreak: str = "bill_id") -> DataFrame:
    """Per bill: closing balance is the running total of amounts (NULL as 0)
    in (date, tiebreak) order; opening is the previous bill's closing, NULL at
    the first bill; change treats a NULL opening as 0."""
    # one exchange on (customer, day) serves the de-duplication, the daily sums
    # and the running window within a day; only the daily sums move again
    b = (
        bills.where(F.col(date).isNotNull()).select(tiebreak, date, key, amount)
        .repartition(key, date).distinct()
        .withColumn("_a", F.coalesce(F.col(amount), F.lit(0)).cast("decimal(20,2)"))
    )
    daily = _earlier(b.groupBy(key, date).agg(F.sum("_a").alias("_total")), key, date, "_total")
    w = Window.partitionBy(key, date).orderBy(tiebreak)
    rows = (
        b.join(daily.select(key, date, "before", "first_period"), [key, date])
        .withColumn("_run", F.sum("_a").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_rn", F.row_number().over(w))
    )
    closing = (F.col("before") + F.col("_run")).cast("decimal(30,2)")
    first = (F.col(date) == F.col("first_period")) & (F.col("_rn") == 1)
    opening = F.when(~first, closing - F.col("_a")).cast("decimal(30,2)")
    return rows.select(
        key, tiebreak, date, F.col(amount).cast("decimal(10,2)").alias(amount),
        opening.alias("opening_balance"), closing.alias("closing_balance"),
        (closing - F.coalesce(opening, F.lit(0))).cast("decimal(30,2)").alias("change"),
    )


def monthly_balance(bills: DataFrame, key: str = "customer_id", date: str = "bill_date",
                    amount: str = "amount") -> DataFrame:
    """Per customer and month: the running balance on the month's first and
    last bill days (the opening includes the first day's bills) and their
    difference.  Built from daily and monthly sums; no row-level window."""
    # repeated rows meet on their bill; sums are made there before customers' rows meet
    daily = (
        bills.where(F.col(date).isNotNull()).select("bill_id", date, key, amount)
        .withColumn("month", F.trunc(date, "month")).repartition("bill_id").distinct()
        .groupBy(key, "month", date)
        .agg(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)").alias("_d"))
    )
    monthly = daily.groupBy(key, "month").agg(
        F.sum("_d").alias("_mt"), F.min_by("_d", date).alias("_first")
    )
    monthly = _earlier(monthly, key, "month", "_mt")
    opening = (F.col("before") + F.col("_first")).cast("decimal(30,2)")
    closing = (F.col("before") + F.col("_mt")).cast("decimal(30,2)")
    return monthly.select(
        key, F.col("month").alias("month_start"), opening.alias("opening_balance"),
        closing.alias("closing_balance"), (closing - opening).cast("decimal(30,2)").alias("change"),
    )


# ---------------------------------------------------------------- jobs


def _bills(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bills")


def run_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Billed revenue per month with the month's first and last day."""
    return monthly_revenue(_bills(spark, root))


def run_revenue_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue beside the previous observed month's, with change and percentage."""
    return sort_bounded(revenue_month_over_month(_bills(spark, root)), "month_start")


def run_customer_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, monthly spend beside the previous observed month's, with change."""
    return customer_month_over_month(_bills(spark, root))


def run_revenue_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month and its running total within the calendar year."""
    return revenue_year_to_date(_bills(spark, root))


def run_revenue_prior_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date revenue beside the previous year's at the same month."""
    return revenue_prior_year_to_date(_bills(spark, root))


def run_revenue_quarter_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month and its running total within the calendar quarter."""
    return revenue_quarter_to_date(_bills(spark, root))


def run_revenue_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    return revenue_year_over_year(_bills(spark, root))


def run_seasonal_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage and revenue per quarter and energy type."""
    return seasonal_usage(_bills(spark, root))


def run_active_customers_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct billed customers per month beside the previous month's count."""
    return active_customer_trend(_bills(spark, root))


def run_billing_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per month: bills, bills paid late or never, rebills and their rates."""
    return billing_accuracy(_bills(spark, root), read_table(spark, root, "payments"))


def run_balance_per_bill(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing running balance of each customer at each bill."""
    return running_balance(_bills(spark, root))


def run_balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: running balance on the first and last bill days."""
    return monthly_balance(_bills(spark, root))


def run_daily_usage_rolling_average(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Daily usage of the validated readings and its mean over the last seven observed days."""
    from wattwise.plans.quality import clean_load

    return daily_usage_rolling_average(clean_load(read_table(spark, root, "meter_readings"), as_of))


def metered_vs_billed(readings: DataFrame, bills: DataFrame) -> DataFrame:
    """Per customer and month: metered usage (validated readings) beside billed
    usage (distinct dated bills, negative usage ignored) and the gap billed
    minus metered, to catch under- and over-billing.

    Both sides are aggregated to (customer, month) before the full outer
    join, so neither the readings of the largest customer nor its bills are
    joined row by row.
    """
    metered = readings.groupBy("customer_id", F.trunc("meter_reading_date", "month").alias("month_start")).agg(
        F.sum("usage_kwh").cast("decimal(20,2)").alias("metered_kwh")
    )
    billed = dated_bills(bills, "customer_id", "usage_kwh").groupBy(
        "customer_id", period_start("bill_date").alias("month_start")
    ).agg(F.sum(F.when(F.col("usage_kwh") >= 0, F.col("usage_kwh"))).cast("decimal(20,2)").alias("billed_kwh"))
    j = metered.join(billed, ["customer_id", "month_start"], "full_outer")
    return j.select(
        "customer_id", "month_start", "metered_kwh", "billed_kwh",
        (F.coalesce("billed_kwh", F.lit(0)) - F.coalesce("metered_kwh", F.lit(0))).cast("decimal(21,2)").alias("gap_kwh"),
    )


def run_meter_usage_vs_billed(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Metered against billed usage per customer and month."""
    from wattwise.plans.quality import clean_load

    return metered_vs_billed(clean_load(read_table(spark, root, "meter_readings"), as_of), _bills(spark, root))
