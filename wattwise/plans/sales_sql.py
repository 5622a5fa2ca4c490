"""Plain SQL statements of the shop sales, salary and calendar reports, used to
check the DataFrame jobs independently (the per-order count is written as a
correlated subquery, the business-day count as a range count over a calendar)."""

_LINES = "(SELECT d.*, o.order_date, o.territory FROM (SELECT DISTINCT * FROM order_details) d " \
         "JOIN shop_orders o ON o.order_id = d.order_id)"

SALES_BY_YEAR_TERRITORY_SQL = f"""
SELECT year(order_date)::INT AS order_year, territory, sum(line_total)::DECIMAL(30,4) AS total_sales
FROM {_LINES} GROUP BY 1, 2
"""

SALES_LINES_WITH_GROUP_TOTAL_SQL = f"""
SELECT detail_id, year(order_date)::INT AS order_year, territory, line_total,
       sum(line_total) OVER (PARTITION BY year(order_date), territory)::DECIMAL(30,4) AS group_total
FROM {_LINES}
"""

MULTI_QUANTITY_LINES_PER_ORDER_SQL = """
SELECT o.order_id, o.order_date,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details) d
         WHERE d.order_id = o.order_id AND d.order_qty > 1)::BIGINT AS multi_qty_lines
FROM shop_orders o
"""

_CATS = ["heating", "cooling", "solar", "lighting", "smart_home", "hot_water", "gift_cards"]


def _pivot_sql(cats, zero):
    cols = []
    for c in cats:
        name = c.replace("_", " ")
        other = "0" if zero else "NULL"
        agg = f"sum(CASE WHEN lower(trim(p.category)) = '{name}' THEN l.line_total ELSE {other} END)"
        cols.append(f"{agg}::DECIMAL(30,4) AS {c}")
    return (
        "SELECT year(l.order_date)::INT AS order_year, " + ", ".join(cols)
        + f" FROM {_LINES} l LEFT JOIN products p ON p.product_id = l.product_id GROUP BY 1"
    )


CATEGORY_SALES_PIVOT_SQL = _pivot_sql(_CATS, zero=False)
CATEGORY_SALES_PIVOT_ZERO_FILL_SQL = _pivot_sql(_CATS, zero=True)
CATEGORY_SALES_PIVOT_DYNAMIC_SQL = _pivot_sql(sorted(_CATS), zero=False)

ORDER_LINE_TOTAL_LISTS_SQL = """
SELECT order_id, string_agg(printf('%.2f', round(line_total, 2)), ',' ORDER BY line_total, detail_id) AS line_totals
FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id
"""

_NAME_TOTALS = """
(SELECT p.name AS product_name, sum(d.line_total) AS total
 FROM (SELECT DISTINCT * FROM order_details) d JOIN products p ON p.product_id = d.product_id GROUP BY p.name)
"""

TOP_PRODUCTS_BY_SALES_SQL = f"""
SELECT * FROM (
  SELECT product_name, total::DECIMAL(30,4) AS total_sales,
         dense_rank() OVER (ORDER BY total DESC)::INT AS sales_rank
  FROM {_NAME_TOTALS}) WHERE sales_rank <= 10
"""

TOP_PRODUCTS_BY_SOURCE_SQL = f"""
SELECT * FROM (
  SELECT product_name, total::DECIMAL(30,4) AS total, dense_rank() OVER (ORDER BY total DESC)::INT AS sales_rank
  FROM {_NAME_TOTALS}) WHERE sales_rank <= 10
"""

TOP_PRODUCTS_BY_NAMED_AGGREGATE_SQL = """
SELECT * FROM (
  SELECT product_name, value, dense_rank() OVER (ORDER BY value DESC)::INT AS value_rank
  FROM (SELECT p.name AS product_name, max(d.line_total)::DECIMAL(38,6) AS value
        FROM (SELECT DISTINCT * FROM order_details) d JOIN products p ON p.product_id = d.product_id
        GROUP BY p.name)) WHERE value_rank <= 15
"""

TOP_PRODUCTS_BY_PURCHASES_SQL = """
SELECT * FROM (
  SELECT product_name, total::DECIMAL(30,4) AS total, dense_rank() OVER (ORDER BY total DESC)::INT AS sales_rank
  FROM (SELECT p.name AS product_name, sum(l.line_total) AS total
        FROM purchase_lines l JOIN products p ON p.product_id = l.product_id GROUP BY p.name)
  WHERE total IS NOT NULL) WHERE sales_rank <= 10
"""

PRODUCTS_ABOVE_AVERAGE_PRICE_SQL = """
SELECT product_id, name, list_price, (SELECT avg(list_price) FROM products)::DECIMAL(23,8) AS avg_price,
       (list_price - (SELECT avg(list_price) FROM products))::DECIMAL(24,8) AS difference
FROM products WHERE list_price > (SELECT avg(list_price) FROM products)
"""

PRODUCT_SHARE_OF_CATEGORY_SQL = """
WITH t AS (SELECT d.product_id, p.category, sum(d.line_total) AS product_total
           FROM (SELECT DISTINCT * FROM order_details) d JOIN products p ON p.product_id = d.product_id
           GROUP BY 1, 2)
SELECT product_id, category, product_total::DECIMAL(30,4) AS product_total,
       (sum(product_total) OVER (PARTITION BY category))::DECIMAL(30,4) AS category_total,
       CASE WHEN sum(product_total) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE 100 * product_total::DOUBLE / (sum(product_total) OVER (PARTITION BY category))::DOUBLE END AS share_pct
FROM t
"""

MONTHLY_SALES_RUNNING_TOTAL_SQL = f"""
SELECT month_start, sales, sum(sales) OVER (ORDER BY month_start)::DECIMAL(38,4) AS running_total
FROM (SELECT date_trunc('month', order_date)::DATE AS month_start, sum(line_total)::DECIMAL(30,4) AS sales
      FROM {_LINES} GROUP BY 1)
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT d.detail_id, d.order_id, o.order_date, o.territory, p.name AS product_name, p.subcategory, p.category,
       d.order_qty, d.line_total
FROM order_details d JOIN shop_orders o ON o.order_id = d.order_id JOIN products p ON p.product_id = d.product_id
"""

ORDERS_PAGE_AFTER_KEY_SQL = """
SELECT order_id, customer_id, order_date, total_due FROM shop_orders ORDER BY order_id LIMIT 100
"""

TRANSACTIONS_CLEAN_SQL = """
SELECT o.order_id AS trans_id, o.customer_id,
       regexp_replace(CASE WHEN c.first_name IS NULL AND c.last_name IS NULL THEN NULL
                           ELSE concat_ws(' ', c.first_name, c.last_name) END, '[^a-zA-Z0-9 ,.\\-]', '', 'g')
         AS customer_name,
       o.order_date AS trans_date, o.total_due AS amount, o.discount,
       CASE WHEN o.discount > 0 THEN 'YES' ELSE 'NO' END AS discount_flag
FROM shop_orders o LEFT JOIN energy_customers c ON c.customer_id = o.customer_id
"""

# the mean is rounded half away from zero in exact integer arithmetic (amounts are positive)
CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT customer_id,
       (((2 * (sum(amount) * 10000)::HUGEINT + 100 * count(amount)) // (200 * count(amount)))
        * 0.01::DECIMAL(3,2))::DECIMAL(23,2) AS avg_spend,
       count(DISTINCT trans_id)::BIGINT AS transaction_count, sum(discount)::DECIMAL(20,2) AS total_discount
FROM ({TRANSACTIONS_CLEAN_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

NTH_HIGHEST_SALARY_SQL = """
SELECT employee_id, full_name, salary FROM staff WHERE salary IS NOT NULL
ORDER BY salary DESC, employee_id LIMIT 1 OFFSET 1
"""

NTH_HIGHEST_SALARY_BY_DEPARTMENT_SQL = """
SELECT department_id, employee_id, full_name, salary FROM (
  SELECT *, dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC) AS r
  FROM staff WHERE salary IS NOT NULL) WHERE r = 2
"""

NTH_RANK_SALARY_BY_DEPARTMENT_SQL = """
SELECT department_id, employee_id, full_name, salary FROM (
  SELECT *, rank() OVER (PARTITION BY department_id ORDER BY salary DESC) AS r
  FROM staff WHERE salary IS NOT NULL) WHERE r = 2
"""

BUSINESS_CALENDAR_SQL = """
WITH b AS (SELECT least(min(order_date), min(ship_date)) AS lo, greatest(max(order_date), max(ship_date)) AS hi
           FROM shop_orders)
SELECT d::DATE AS date_value, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END::INT AS weekend_flag,
       CASE WHEN (month(d) = 1 AND day(d) = 1) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 12 AND day(d) = 25)
            THEN 1 ELSE 0 END::INT AS holiday_flag
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
"""

ORDER_BUSINESS_DAYS_SQL = f"""
WITH c AS ({BUSINESS_CALENDAR_SQL})
SELECT o.order_id, o.order_date, o.ship_date,
       (SELECT count(*) FROM c WHERE c.date_value BETWEEN o.order_date AND o.ship_date
          AND c.weekend_flag = 0 AND c.holiday_flag = 0)::INT AS business_days
FROM shop_orders o WHERE year(o.order_date) = 2024
"""
