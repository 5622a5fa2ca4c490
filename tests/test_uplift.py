"""Billing before and after campaign offers, against SQL and by hand."""

import pytest

from tests.oracle import assert_same, duck
from wattwise.plans.campaigns import BILLING_UPLIFT_SQL, billing_uplift, run_campaign_billing_uplift


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(run_campaign_billing_uplift(spark, path), duck(path), BILLING_UPLIFT_SQL)


def test_edges_and_repeated_offers(spark):
    offers = spark.createDataFrame([("A", 1, "2024-04-10", "Ignored"), ("A", 1, "2024-04-20", "Accepted"), ("A", 2, "2024-04-10", None), ("A", 3, "2024-04-10", "accepted"),
                                    ("B", 1, "2024-04-15", "Accepted")], "campaign_name string, customer_id long, day string, response string").selectExpr("*", "date(day) AS offer_date")
    bills = [(1, 1, "2024-03-30", 1), (2, 1, "2024-03-31", 2), (3, 1, "2024-04-09", 4), (4, 1, "2024-04-10", 8), (4, 1, "2024-04-10", 8), (5, 1, "2024-04-19", 16),
             (6, 1, "2024-04-20", 32), (7, 2, "2024-04-10", 64), (8, 1, None, 128), (9, 2, "2024-04-11", None)]
    bills = spark.createDataFrame(bills, "bill_id long, customer_id long, day string, amount long").selectExpr("*", "date(day) AS bill_date")
    got = {r.campaign_name: tuple(r)[1:] for r in billing_uplift(offers, bills, days=10).collect()}
    assert got == {"A": (1, 2, 18.0, 32.0, -14.0), "B": (1, 0, 16.0 + 32.0 - 4.0 - 8.0, None, None)}


def test_one_row_a_day_is_shuffled(spark, root):
    plan = run_campaign_billing_uplift(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
