import pytest

from tests.oracle import assert_same, duck
from wattwise.plans import billing, billing_sql, rfm

CASES = [
    ("bills_cleanse", billing.run_bills_cleanse, billing_sql.BILLS_CLEANSE_SQL),
    ("customer_monthly_billing", billing.run_customer_monthly_billing, billing_sql.CUSTOMER_MONTHLY_BILLING_SQL),
    ("customer_billing_activity", billing.run_customer_billing_activity, billing_sql.CUSTOMER_BILLING_ACTIVITY_SQL),
    ("churn_flags", billing.run_churn_flags, billing_sql.CHURN_FLAGS_SQL),
    ("rfm_base", rfm.run_rfm_base, billing_sql.RFM_BASE_SQL),
    ("rfm_quintile_scores", rfm.run_rfm_quintile_scores, billing_sql.RFM_QUINTILE_SCORES_SQL),
    ("rfm_segments", rfm.run_rfm_segments, billing_sql.RFM_SEGMENTS_SQL),
    ("segment_campaign_actions", rfm.run_segment_campaign_actions, billing_sql.SEGMENT_CAMPAIGN_ACTIONS_SQL),
    ("customer_value_churn_segments", rfm.run_customer_value_churn_segments,
     billing_sql.CUSTOMER_VALUE_CHURN_SEGMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql, name)
