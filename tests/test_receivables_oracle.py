import pytest

from tests.oracle import assert_same, duck
from wattwise.plans import baskets, receivables

CASES = [
    ("receivables_ageing", receivables.run_receivables_ageing, receivables.RECEIVABLES_AGEING_SQL),
    ("revenue_by_plan_in_force", receivables.run_revenue_by_plan_in_force, receivables.REVENUE_BY_PLAN_IN_FORCE_SQL),
    ("products_bought_together", baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql, name)
