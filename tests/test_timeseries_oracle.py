import pytest

from tests.oracle import assert_same, duck
from wattwise.plans import quality, timeseries, timeseries_sql as q

CASES = [
    ("monthly_revenue", timeseries.run_monthly_revenue, q.MONTHLY_REVENUE_SQL),
    ("revenue_month_over_month", timeseries.run_revenue_month_over_month, q.REVENUE_MONTH_OVER_MONTH_SQL),
    ("customer_month_over_month", timeseries.run_customer_month_over_month, q.CUSTOMER_MONTH_OVER_MONTH_SQL),
    ("revenue_year_to_date", timeseries.run_revenue_year_to_date, q.REVENUE_YEAR_TO_DATE_SQL),
    ("revenue_quarter_to_date", timeseries.run_revenue_quarter_to_date, q.REVENUE_QUARTER_TO_DATE_SQL),
    ("revenue_prior_year_to_date", timeseries.run_revenue_prior_year_to_date, q.REVENUE_PRIOR_YEAR_TO_DATE_SQL),
    ("revenue_year_over_year", timeseries.run_revenue_year_over_year, q.REVENUE_YEAR_OVER_YEAR_SQL),
    ("seasonal_usage", timeseries.run_seasonal_usage, q.SEASONAL_USAGE_SQL),
    ("active_customers_trend", timeseries.run_active_customers_trend, q.ACTIVE_CUSTOMERS_TREND_SQL),
    ("billing_accuracy", timeseries.run_billing_accuracy, q.BILLING_ACCURACY_SQL),
    ("balance_per_bill", timeseries.run_balance_per_bill, q.BALANCE_PER_BILL_SQL),
    ("balance_monthly", timeseries.run_balance_monthly, q.BALANCE_MONTHLY_SQL),
    ("usage_validated_load", quality.run_usage_validated_load, q.USAGE_VALIDATED_LOAD_SQL),
    ("usage_error_log", quality.run_usage_error_log, q.USAGE_ERROR_LOG_SQL),
    ("usage_duplicate_keys", quality.run_usage_duplicate_keys, q.USAGE_DUPLICATE_KEYS_SQL),
    ("usage_batch_summary", quality.run_usage_batch_summary, q.USAGE_BATCH_SUMMARY_SQL),
    ("meter_reading_lateness", quality.run_meter_reading_lateness, q.METER_READING_LATENESS_SQL),
    ("meter_usage_vs_billed", timeseries.run_meter_usage_vs_billed, q.METER_USAGE_VS_BILLED_SQL),
    ("daily_usage_rolling_average", timeseries.run_daily_usage_rolling_average, q.DAILY_USAGE_ROLLING_AVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql, name)
