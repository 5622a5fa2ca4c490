"""Forecasts of lapsing customers: what they may know, and how well they rank."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from wattwise.plans.forecast import CUTOFF, cutoff_rows, forecast_by_band, lapse_forecast, run_churn_forecast
from wattwise.sources.tables import read_table

BILLS = "bill_id long, customer_id long, bill_date date, amount long"
PAYMENTS = "customer_id long, payment_date date, amount long"


def ranked(rows):
    """Share of pairs in which a lapsed customer has the higher probability."""
    gone = np.array([r.churn_probability for r in rows if r.lapsed])
    here = np.array([r.churn_probability for r in rows if not r.lapsed])
    return ((gone[:, None] > here).mean() + (gone[:, None] >= here).mean()) / 2


def test_ranks_customers(spark, small_root, root):
    rows = run_churn_forecast(spark, root).collect()
    assert len({r.customer_id for r in rows}) == len(rows) > 100 and all(0 <= r.churn_probability <= 1 for r in rows)
    assert ranked(rows) >= 0.65
    bills = {(r.customer_id, r.bill_date) for r in read_table(spark, root, "bills").collect() if r.bill_date}
    billed = lambda start: {c for c, d in bills if start <= d < start + dt.timedelta(90)}
    before, after = billed(CUTOFF - dt.timedelta(90)), billed(CUTOFF)
    assert {r.customer_id: r.lapsed for r in rows} == {c: int(c not in after) for c in before}


def test_later_rows_change_nothing(spark, root):
    bills, payments = read_table(spark, root, "bills"), read_table(spark, root, "payments")
    early = lapse_forecast(bills.where(F.col("bill_date") < F.lit(CUTOFF)), payments.where(F.col("payment_date") < F.lit(CUTOFF)))
    known = {r.customer_id: r.churn_probability for r in early.collect()}
    whole = {r.customer_id: r.churn_probability for r in lapse_forecast(bills.union(bills), payments).collect()}
    assert known.keys() == whole.keys() and all(abs(known[c] - whole[c]) < 1e-6 for c in known)


def test_edges_of_periods(spark):
    day = lambda n: CUTOFF + dt.timedelta(n)
    bills = spark.createDataFrame([(1, 1, day(-90), 1), (2, 1, day(89), 1), (3, 2, day(-1), 1), (4, 2, day(90), 1), (5, 3, day(-91), 1), (6, 4, day(0), 1), (7, 5, None, 1)], BILLS)
    rows = cutoff_rows(bills, spark.createDataFrame([], PAYMENTS)).collect()
    assert {(r.customer_id, r.cutoff, r.lapsed) for r in rows} == {(1, 0, 0), (2, 0, 1), (3, 1, 1)}


def test_without_a_past(spark):
    bills = spark.createDataFrame([(1, 1, CUTOFF - dt.timedelta(3), None)], BILLS)
    assert [tuple(r) for r in lapse_forecast(bills, spark.createDataFrame([], PAYMENTS)).collect()] == [(1, 0.5, 1)]
    assert lapse_forecast(bills.limit(0), spark.createDataFrame([], PAYMENTS)).count() == 0


def test_bands(spark):
    forecast = spark.createDataFrame([(1, 0.05, 0), (2, 0.91, 1), (3, 1.0, 0)], "customer_id long, churn_probability double, lapsed int")
    rows = [(r.from_probability, r.customers, r.expected_lapsed, r.lapsed, float(r.lapsed_pct)) for r in forecast_by_band(forecast).orderBy("from_probability").collect()]
    assert rows == [(0.0, 1, 0.1, 0, 0.0), (0.9, 2, 1.9, 1, 50.0)]
