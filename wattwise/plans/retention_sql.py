"""Plain SQL statements of the churn, retention and campaign jobs, used to
check the DataFrame jobs independently."""

from wattwise.plans.billing_sql import CHURN_FLAGS_SQL, PROFILE_SQL

CHURN_BY_PLAN_SQL = f"""
SELECT tariff_plan, count(*)::BIGINT AS total_customers,
       count(CASE WHEN churn_flag = 'Y' THEN 1 END)::BIGINT AS churned_customers,
       round(100.0 * count(CASE WHEN churn_flag = 'Y' THEN 1 END)::DECIMAL(18,0) / count(*), 2)::DECIMAL(10,2)
         AS churn_rate_pct
FROM ({CHURN_FLAGS_SQL}) GROUP BY tariff_plan
"""

CHURN_BY_REGION_SQL = f"""
SELECT region, count(*)::BIGINT AS customers,
       round(sum(sum_bill)::DECIMAL(30,4) / sum(n_bills), 2)::DECIMAL(20,2) AS avg_bill,
       round(sum(sum_paid)::DECIMAL(30,4) / sum(n_pay), 2)::DECIMAL(20,2) AS avg_payment,
       round(100.0 * sum(churned)::DECIMAL(18,0) / count(*), 2)::DECIMAL(10,2) AS churn_rate_pct
FROM ({PROFILE_SQL}) WHERE n_bills > 0 AND n_pay > 0 GROUP BY region
"""

CHURN_MONTHLY_TREND_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', bill_date)::DATE AS month
           FROM bills WHERE bill_date IS NOT NULL),
m AS (SELECT DISTINCT month FROM a)
SELECT m.month, count(*)::BIGINT AS prev_customers,
       count(*) FILTER (WHERE cur.customer_id IS NULL)::BIGINT AS lost_customers,
       round(100.0 * (count(*) FILTER (WHERE cur.customer_id IS NULL))::DECIMAL(18,0) / count(*), 2)::DECIMAL(10,2)
         AS churn_pct
FROM m JOIN a p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN a cur ON cur.customer_id = p.customer_id AND cur.month = m.month
GROUP BY m.month
"""

RECOVERABLE_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, last_bill_date, sum_paid::DECIMAL(30,2) AS total_paid,
       round(sum_bill::DECIMAL(30,4) / n_amt, 2)::DECIMAL(20,2) AS avg_bill,
       CASE WHEN DATE '2025-01-01' - last_bill_date BETWEEN 30 AND 180 THEN 'High Recovery Chance'
            ELSE 'Low Recovery Chance' END AS recovery_chance
FROM ({PROFILE_SQL}) WHERE churned = 1 AND n_bills > 0 AND n_pay > 0
"""

DISCOUNT_TARGETS_SQL = f"""
SELECT customer_id, customer_name,
       round(sum_bill::DECIMAL(30,4) / n_amt, 2)::DECIMAL(20,2) AS avg_bill,
       round(sum_paid::DECIMAL(30,4) / n_pamt, 2)::DECIMAL(20,2) AS avg_payment
FROM ({PROFILE_SQL})
WHERE churned = 1 AND n_bills > 0 AND n_pay > 0
  AND sum_bill::DECIMAL(30,4) / n_amt - sum_paid::DECIMAL(30,4) / n_pamt > 50
"""

TARIFF_ACTIONS_SQL = f"""
SELECT tariff_plan, churn_rate_pct,
       CASE WHEN churn_rate_pct > 20 THEN 'Recommend Plan Switch' ELSE 'Keep Current Plan' END AS recommendation
FROM ({CHURN_BY_PLAN_SQL})
"""

FEEDBACK_TARGETS_SQL = f"""
SELECT customer_id, last_bill_date, sum_paid::DECIMAL(30,2) AS total_paid
FROM ({PROFILE_SQL})
WHERE churned = 1 AND DATE '2025-01-01' - last_bill_date > 120 AND sum_paid > 1000
"""

AUTOPAY_TARGETS_SQL = f"""
SELECT customer_id, bill_days::BIGINT AS bill_days, pay_days::BIGINT AS pay_days,
       pay_days::DOUBLE / bill_days AS payment_ratio
FROM ({PROFILE_SQL})
WHERE churned = 1 AND bill_days > 0 AND pay_days::DOUBLE / bill_days < 0.8
"""

PAYMENT_RATIO_BY_SEGMENT_SQL = f"""
SELECT region, tariff_plan, sum(sum_bill)::DECIMAL(30,2) AS total_billed,
       sum(sum_paid)::DECIMAL(30,2) AS total_paid,
       CASE WHEN sum(sum_bill) = 0 THEN NULL ELSE sum(sum_paid)::DOUBLE / sum(sum_bill)::DOUBLE END AS payment_ratio
FROM ({PROFILE_SQL}) GROUP BY region, tariff_plan
"""

RETENTION_STRATEGY_SUMMARY_SQL = f"""
WITH p AS ({PROFILE_SQL}),
t AS (SELECT customer_id, 'Discount Campaign' AS strategy FROM ({DISCOUNT_TARGETS_SQL})
      UNION ALL
      SELECT p.customer_id, 'Tariff Optimization' FROM p
        JOIN ({TARIFF_ACTIONS_SQL}) ta ON ta.tariff_plan IS NOT DISTINCT FROM p.tariff_plan
       WHERE p.churned = 1 AND ta.recommendation = 'Recommend Plan Switch'
      UNION ALL
      SELECT customer_id, 'Feedback Loop' FROM ({FEEDBACK_TARGETS_SQL})
      UNION ALL
      SELECT customer_id, 'Auto Payment Offers' FROM ({AUTOPAY_TARGETS_SQL}))
SELECT strategy, count(DISTINCT customer_id)::BIGINT AS target_customers FROM t GROUP BY strategy
"""

CAMPAIGN_PERFORMANCE_SQL = """
SELECT campaign_name, count(DISTINCT customer_id)::BIGINT AS customers_targeted,
       count(CASE WHEN response = 'Accepted' THEN 1 END)::BIGINT AS customers_retained,
       round(100.0 * count(CASE WHEN response = 'Accepted' THEN 1 END)::DECIMAL(18,0)
             / count(DISTINCT customer_id), 2)::DECIMAL(10,2) AS retention_rate,
       coalesce(sum(CASE WHEN response = 'Accepted' THEN new_bill_amount END), 0)::DECIMAL(20,2)
         AS revenue_from_campaign
FROM campaign_offers GROUP BY campaign_name
"""

CAMPAIGN_CHURN_IMPACT_SQL = f"""
SELECT o.campaign_name,
       count(DISTINCT CASE WHEN f.is_churned = 1 THEN o.customer_id END)::BIGINT AS churned_customers,
       count(DISTINCT CASE WHEN f.is_churned = 0 THEN o.customer_id END)::BIGINT AS active_customers,
       round(100.0 * count(DISTINCT CASE WHEN f.is_churned = 0 THEN o.customer_id END)::DECIMAL(18,0)
             / count(DISTINCT o.customer_id), 2)::DECIMAL(10,2) AS post_campaign_retention_pct
FROM campaign_offers o JOIN ({CHURN_FLAGS_SQL}) f ON f.customer_id = o.customer_id
GROUP BY o.campaign_name
"""

CUSTOMER_360_PROFILE_SQL = f"""
SELECT customer_id, customer_name, tariff_plan, region, churned, n_bills::BIGINT AS n_bills,
       sum_bill::DECIMAL(30,2) AS sum_bill,
       CASE WHEN n_amt > 0 THEN sum_bill::DECIMAL(30,4) / n_amt END AS mean_bill,
       last_bill_date, bill_days::BIGINT AS bill_days, n_pay::BIGINT AS n_pay, sum_paid::DECIMAL(30,2) AS sum_paid,
       CASE WHEN n_pamt > 0 THEN sum_paid::DECIMAL(30,4) / n_pamt END AS mean_paid, pay_days::BIGINT AS pay_days,
       missed::BIGINT AS missed_payments
FROM ({PROFILE_SQL})
"""

UNALLOCATED_PAYMENTS_SQL = """
SELECT date_trunc('month', p.payment_date)::DATE AS month_start, lower(trim(p.channel)) AS channel,
       count(*)::BIGINT AS payments, count(*) FILTER (WHERE p.bill_id IS NULL)::BIGINT AS without_bill,
       count(*) FILTER (WHERE p.bill_id IS NOT NULL)::BIGINT AS unknown_bill,
       sum(p.amount)::DECIMAL(20,2) AS amount
FROM payments p
WHERE p.bill_id IS NULL OR p.bill_id NOT IN (SELECT bill_id FROM bills WHERE bill_id IS NOT NULL)
GROUP BY 1, 2
"""
