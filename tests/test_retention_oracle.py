import pytest

from tests.oracle import assert_same, duck
from wattwise.plans import campaigns, retention, retention_sql

CASES = [
    ("customer_360_profile", retention.run_customer_360_profile, retention_sql.CUSTOMER_360_PROFILE_SQL),
    ("churn_by_plan", retention.run_churn_by_plan, retention_sql.CHURN_BY_PLAN_SQL),
    ("churn_by_region", retention.run_churn_by_region, retention_sql.CHURN_BY_REGION_SQL),
    ("churn_monthly_trend", retention.run_churn_monthly_trend, retention_sql.CHURN_MONTHLY_TREND_SQL),
    ("recoverable_customers", retention.run_recoverable_customers, retention_sql.RECOVERABLE_CUSTOMERS_SQL),
    ("discount_targets", retention.run_discount_targets, retention_sql.DISCOUNT_TARGETS_SQL),
    ("tariff_actions", retention.run_tariff_actions, retention_sql.TARIFF_ACTIONS_SQL),
    ("feedback_targets", retention.run_feedback_targets, retention_sql.FEEDBACK_TARGETS_SQL),
    ("autopay_targets", retention.run_autopay_targets, retention_sql.AUTOPAY_TARGETS_SQL),
    ("payment_ratio_by_segment", retention.run_payment_ratio_by_segment, retention_sql.PAYMENT_RATIO_BY_SEGMENT_SQL),
    ("retention_strategy_summary", retention.run_retention_strategy_summary,
     retention_sql.RETENTION_STRATEGY_SUMMARY_SQL),
    ("unallocated_payments", retention.run_unallocated_payments, retention_sql.UNALLOCATED_PAYMENTS_SQL),
    ("campaign_performance", campaigns.run_campaign_performance, retention_sql.CAMPAIGN_PERFORMANCE_SQL),
    ("campaign_churn_impact", campaigns.run_campaign_churn_impact, retention_sql.CAMPAIGN_CHURN_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql, name)
