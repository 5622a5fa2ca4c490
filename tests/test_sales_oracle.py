import pytest

from tests.oracle import assert_same, duck
from wattwise.plans import calendars, sales, sales_sql as q, staff

CASES = [
    ("sales_by_year_territory", sales.run_sales_by_year_territory, q.SALES_BY_YEAR_TERRITORY_SQL),
    ("sales_lines_with_group_total", sales.run_sales_lines_with_group_total, q.SALES_LINES_WITH_GROUP_TOTAL_SQL),
    ("multi_quantity_lines_per_order", sales.run_multi_quantity_lines_per_order, q.MULTI_QUANTITY_LINES_PER_ORDER_SQL),
    ("multi_quantity_lines_subquery", sales.run_multi_quantity_lines_subquery, q.MULTI_QUANTITY_LINES_PER_ORDER_SQL),
    ("multi_quantity_lines_window", sales.run_multi_quantity_lines_window, q.MULTI_QUANTITY_LINES_PER_ORDER_SQL),
    ("category_sales_pivot", sales.run_category_sales_pivot, q.CATEGORY_SALES_PIVOT_SQL),
    ("category_sales_pivot_zero_fill", sales.run_category_sales_pivot_zero_fill, q.CATEGORY_SALES_PIVOT_ZERO_FILL_SQL),
    ("category_sales_pivot_dynamic", sales.run_category_sales_pivot_dynamic, q.CATEGORY_SALES_PIVOT_DYNAMIC_SQL),
    ("order_line_total_lists", sales.run_order_line_total_lists, q.ORDER_LINE_TOTAL_LISTS_SQL),
    ("top_products_by_sales", sales.run_top_products_by_sales, q.TOP_PRODUCTS_BY_SALES_SQL),
    ("top_products_by_source", sales.run_top_products_by_source, q.TOP_PRODUCTS_BY_SOURCE_SQL),
    ("top_products_by_named_aggregate", sales.run_top_products_by_named_aggregate,
     q.TOP_PRODUCTS_BY_NAMED_AGGREGATE_SQL),
    ("top_products_by_purchases", sales.run_top_products_by_purchases, q.TOP_PRODUCTS_BY_PURCHASES_SQL),
    ("products_above_average_price", sales.run_products_above_average_price, q.PRODUCTS_ABOVE_AVERAGE_PRICE_SQL),
    ("product_share_of_category", sales.run_product_share_of_category, q.PRODUCT_SHARE_OF_CATEGORY_SQL),
    ("monthly_sales_running_total", sales.run_monthly_sales_running_total, q.MONTHLY_SALES_RUNNING_TOTAL_SQL),
    ("order_lines_enriched", sales.run_order_lines_enriched, q.ORDER_LINES_ENRICHED_SQL),
    ("orders_page_after_key", sales.run_orders_page_after_key, q.ORDERS_PAGE_AFTER_KEY_SQL),
    ("transactions_clean", sales.run_transactions_clean, q.TRANSACTIONS_CLEAN_SQL),
    ("customer_spend_summary", sales.run_customer_spend_summary, q.CUSTOMER_SPEND_SUMMARY_SQL),
    ("nth_highest_salary", staff.run_nth_highest_salary, q.NTH_HIGHEST_SALARY_SQL),
    ("nth_highest_salary_by_department", staff.run_nth_highest_salary_by_department,
     q.NTH_HIGHEST_SALARY_BY_DEPARTMENT_SQL),
    ("nth_rank_salary_by_department", staff.run_nth_rank_salary_by_department, q.NTH_RANK_SALARY_BY_DEPARTMENT_SQL),
    ("business_calendar", calendars.run_business_calendar, q.BUSINESS_CALENDAR_SQL),
    ("order_business_days", calendars.run_order_business_days, q.ORDER_BUSINESS_DAYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql, name)
