"""Plain SQL statements of the time-intelligence, balance and meter-reading
quality jobs, used to check the DataFrame jobs independently."""

_DATED = "(SELECT DISTINCT * FROM bills WHERE bill_date IS NOT NULL)"

MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', bill_date)::DATE AS month_start, last_day(date_trunc('month', bill_date))::DATE AS month_end,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue
FROM {_DATED} GROUP BY 1, 2
"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
l AS (SELECT month_start, revenue, lag(revenue) OVER (ORDER BY month_start) AS prev_revenue FROM m)
SELECT month_start, revenue, prev_revenue::DECIMAL(20,2) AS prev_revenue,
       (revenue - prev_revenue)::DECIMAL(21,2) AS change,
       CASE WHEN prev_revenue = 0 THEN NULL
            ELSE round(100 * (revenue - prev_revenue)::DECIMAL(30,4) / prev_revenue, 2) END::DECIMAL(10,2) AS pct_change
FROM l
"""

CUSTOMER_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT customer_id, date_trunc('month', bill_date)::DATE AS month_start, sum(amount)::DECIMAL(20,2) AS spend
           FROM {_DATED} GROUP BY 1, 2),
l AS (SELECT *, lag(spend) OVER (PARTITION BY customer_id ORDER BY month_start) AS prev_spend FROM m)
SELECT customer_id, month_start, spend, prev_spend::DECIMAL(20,2) AS prev_spend,
       (spend - prev_spend)::DECIMAL(21,2) AS change,
       CASE WHEN prev_spend = 0 THEN NULL
            ELSE round(100 * (spend - prev_spend)::DECIMAL(30,4) / prev_spend, 2) END::DECIMAL(10,2) AS pct_change
FROM l
"""

REVENUE_YEAR_TO_DATE_SQL = f"""
SELECT month_start, revenue,
       sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start)::DECIMAL(30,2) AS ytd_revenue
FROM ({MONTHLY_REVENUE_SQL})
"""

REVENUE_QUARTER_TO_DATE_SQL = f"""
SELECT month_start, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('quarter', month_start) ORDER BY month_start)::DECIMAL(30,2)
         AS qtd_revenue
FROM ({MONTHLY_REVENUE_SQL})
"""

REVENUE_PRIOR_YEAR_TO_DATE_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}), y AS ({REVENUE_YEAR_TO_DATE_SQL})
SELECT y.month_start, y.ytd_revenue,
       (SELECT sum(p.revenue) FROM m p
         WHERE year(p.month_start) = year(y.month_start) - 1
           AND month(p.month_start) <= month(y.month_start))::DECIMAL(30,2) AS prev_ytd_revenue
FROM y
"""

REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT c.month_start, c.revenue, p.revenue AS prev_year_revenue,
       (c.revenue - p.revenue)::DECIMAL(21,2) AS change,
       CASE WHEN p.revenue = 0 THEN NULL
            ELSE round(100 * (c.revenue - p.revenue)::DECIMAL(30,4) / p.revenue, 2) END::DECIMAL(10,2) AS pct_change
FROM m c LEFT JOIN m p ON p.month_start = (c.month_start - INTERVAL 12 MONTH)::DATE
"""

SEASONAL_USAGE_SQL = f"""
SELECT date_trunc('quarter', bill_date)::DATE AS quarter_start, upper(trim(energy_type)) AS energy_type,
       sum(CASE WHEN usage_kwh >= 0 THEN usage_kwh END)::DECIMAL(20,2) AS total_usage,
       sum(amount)::DECIMAL(20,2) AS total_revenue
FROM {_DATED} GROUP BY 1, 2
"""

ACTIVE_CUSTOMERS_TREND_SQL = f"""
WITH m AS (SELECT date_trunc('month', bill_date)::DATE AS month_start, count(DISTINCT customer_id) AS a
           FROM {_DATED} GROUP BY 1),
l AS (SELECT month_start, a, lag(a) OVER (ORDER BY month_start) AS p FROM m)
SELECT month_start, a::BIGINT AS active_customers, p::BIGINT AS prev_active,
       CASE WHEN p = 0 THEN NULL ELSE round(100 * (a - p)::DECIMAL(30,4) / p, 2) END::DECIMAL(10,2) AS retention_rate
FROM l
"""

BILLING_ACCURACY_SQL = f"""
WITH b AS {_DATED},
fp AS (SELECT bill_id, min(payment_date) AS first_payment FROM payments WHERE bill_id IS NOT NULL GROUP BY bill_id),
x AS (SELECT b.*, fp.first_payment,
             b.bill_id <> min(b.bill_id) OVER (PARTITION BY b.customer_id, b.bill_date) AS is_rebill
      FROM b LEFT JOIN fp ON fp.bill_id = b.bill_id)
SELECT date_trunc('month', bill_date)::DATE AS month_start, count(DISTINCT bill_id)::BIGINT AS bills,
       count(*) FILTER (WHERE first_payment IS NULL OR first_payment > bill_date + 30)::BIGINT AS late_bills,
       count(*) FILTER (WHERE is_rebill)::BIGINT AS rebills,
       round(100 * (count(*) FILTER (WHERE first_payment IS NULL OR first_payment > bill_date + 30))::DECIMAL(30,4)
             / count(DISTINCT bill_id), 2)::DECIMAL(10,2) AS late_pct,
       round(100 * (count(*) FILTER (WHERE is_rebill))::DECIMAL(30,4) / count(DISTINCT bill_id), 2)::DECIMAL(10,2)
         AS rebill_pct
FROM x GROUP BY 1
"""

BALANCE_PER_BILL_SQL = f"""
WITH b AS {_DATED},
r AS (SELECT customer_id, bill_id, bill_date, amount,
             sum(coalesce(amount, 0)) OVER (PARTITION BY customer_id ORDER BY bill_date, bill_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing
      FROM b),
o AS (SELECT *, lag(closing) OVER (PARTITION BY customer_id ORDER BY bill_date, bill_id) AS opening FROM r)
SELECT customer_id, bill_id, bill_date, amount, opening::DECIMAL(30,2) AS opening_balance,
       closing::DECIMAL(30,2) AS closing_balance, (closing - coalesce(opening, 0))::DECIMAL(30,2) AS change
FROM o
"""

BALANCE_MONTHLY_SQL = f"""
WITH d AS (SELECT customer_id, bill_date, coalesce(sum(amount), 0) AS t FROM {_DATED} GROUP BY 1, 2),
r AS (SELECT *, date_trunc('month', bill_date)::DATE AS month_start,
             sum(t) OVER (PARTITION BY customer_id ORDER BY bill_date) AS running FROM d),
f AS (SELECT customer_id, month_start,
             arg_min(running, bill_date) AS opening, arg_max(running, bill_date) AS closing
      FROM r GROUP BY 1, 2)
SELECT customer_id, month_start, opening::DECIMAL(30,2) AS opening_balance, closing::DECIMAL(30,2) AS closing_balance,
       (closing - opening)::DECIMAL(30,2) AS change
FROM f
"""

_LATEST = """
(SELECT * FROM (
   SELECT customer_id, meter_reading_date, usage_kwh, meter_id, updated_timestamp,
          row_number() OVER (PARTITION BY customer_id, meter_reading_date
                             ORDER BY updated_timestamp DESC NULLS LAST, meter_id DESC NULLS LAST,
                                      usage_kwh DESC NULLS LAST) AS rn
   FROM meter_readings) WHERE rn = 1)
"""

USAGE_VALIDATED_LOAD_SQL = f"""
SELECT customer_id, meter_reading_date, usage_kwh, meter_id, updated_timestamp FROM {_LATEST}
WHERE customer_id IS NOT NULL AND meter_reading_date IS NOT NULL AND usage_kwh IS NOT NULL
  AND usage_kwh BETWEEN 0 AND 2000 AND meter_reading_date <= DATE '2025-01-01'
"""

USAGE_ERROR_LOG_SQL = """
SELECT 20250101::BIGINT AS batch_id, customer_id AS record_id, 'NULL_CHECK_FAILED' AS issue_type,
       'Essential field missing' AS issue_description, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM meter_readings WHERE customer_id IS NULL OR meter_reading_date IS NULL OR usage_kwh IS NULL
"""

USAGE_DUPLICATE_KEYS_SQL = """
SELECT customer_id, meter_reading_date, count(*)::BIGINT AS duplicate_count
FROM meter_readings GROUP BY 1, 2 HAVING count(*) > 1
"""

USAGE_BATCH_SUMMARY_SQL = f"""
SELECT 20250101::BIGINT AS batch_id,
       (SELECT count(*) FROM meter_readings)::BIGINT AS total_records,
       (SELECT count(*) FROM meter_readings
         WHERE customer_id IS NULL OR meter_reading_date IS NULL OR usage_kwh IS NULL)::BIGINT AS null_count,
       (SELECT count(*) FROM ({USAGE_DUPLICATE_KEYS_SQL}))::BIGINT AS duplicate_count,
       (SELECT count(*) FROM meter_readings
         WHERE usage_kwh < 0 OR usage_kwh > 2000 OR meter_reading_date > DATE '2025-01-01')::BIGINT AS invalid_count,
       (SELECT count(*) FROM ({USAGE_VALIDATED_LOAD_SQL}))::BIGINT AS loaded_count,
       TIMESTAMP '2025-01-01 00:00:00' AS processed_at
"""

DAILY_USAGE_ROLLING_AVERAGE_SQL = f"""
WITH d AS (SELECT meter_reading_date AS reading_date, sum(usage_kwh)::DECIMAL(20,2) AS daily_usage
           FROM ({USAGE_VALIDATED_LOAD_SQL}) GROUP BY 1)
SELECT reading_date, daily_usage,
       avg(daily_usage::DOUBLE) OVER (ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7
FROM d
"""

METER_READING_LATENESS_SQL = """
SELECT batch_id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE updated_timestamp::DATE - meter_reading_date >= 10)::BIGINT AS late_readings,
       round(100 * (count(*) FILTER (WHERE updated_timestamp::DATE - meter_reading_date >= 10))::DECIMAL(30,4)
             / count(*), 2)::DECIMAL(10,2) AS late_pct,
       max(updated_timestamp::DATE - meter_reading_date)::INT AS max_delay_days
FROM meter_readings GROUP BY batch_id
"""

METER_USAGE_VS_BILLED_SQL = f"""
WITH m AS (SELECT customer_id, date_trunc('month', meter_reading_date)::DATE AS month_start,
                  sum(usage_kwh)::DECIMAL(20,2) AS metered_kwh
           FROM ({USAGE_VALIDATED_LOAD_SQL}) GROUP BY 1, 2),
b AS (SELECT customer_id, date_trunc('month', bill_date)::DATE AS month_start,
             sum(CASE WHEN usage_kwh >= 0 THEN usage_kwh END)::DECIMAL(20,2) AS billed_kwh
      FROM {_DATED} GROUP BY 1, 2)
SELECT coalesce(m.customer_id, b.customer_id) AS customer_id, coalesce(m.month_start, b.month_start) AS month_start,
       m.metered_kwh, b.billed_kwh, (coalesce(b.billed_kwh, 0) - coalesce(m.metered_kwh, 0))::DECIMAL(21,2) AS gap_kwh
FROM m FULL OUTER JOIN b ON m.customer_id = b.customer_id AND m.month_start = b.month_start
"""
