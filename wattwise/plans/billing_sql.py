"""Plain SQL statements of the billing jobs, written the direct way (fan-in
joins, ``count(DISTINCT)``), used to check the DataFrame jobs independently.
They run on DuckDB or any engine with standard SQL over the same tables."""

BILLS_CLEANSE_SQL = """
SELECT b.bill_id, b.customer_id, b.bill_date,
       upper(trim(b.energy_type)) AS energy_type,
       CASE WHEN b.usage_kwh < 0 THEN NULL ELSE b.usage_kwh END AS usage_kwh,
       coalesce(b.amount, 0)::DECIMAL(10,2) AS amount,
       b.paid,
       nullif(trim(c.state), '') AS state
FROM bills b JOIN energy_customers c ON b.customer_id = c.customer_id
WHERE b.bill_date IS NOT NULL
"""

CUSTOMER_MONTHLY_BILLING_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM ({BILLS_CLEANSE_SQL}))
SELECT customer_id, date_trunc('month', bill_date)::DATE AS month,
       sum(amount)::DECIMAL(20,2) AS total_spent,
       count(DISTINCT bill_id)::BIGINT AS bill_count,
       sum(usage_kwh)::DECIMAL(20,2) AS total_usage,
       max(bill_date) AS last_bill_date
FROM clean GROUP BY 1, 2
"""

CUSTOMER_BILLING_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT * FROM bills)
SELECT c.customer_id, max(b.bill_date) AS last_bill_date,
       count(DISTINCT b.bill_id)::BIGINT AS total_bills,
       sum(b.amount)::DECIMAL(20,2) AS total_revenue,
       count(CASE WHEN b.paid = false THEN 1 END)::BIGINT AS missed_payments,
       avg(b.amount)::DOUBLE AS avg_bill_amount,
       avg(b.usage_kwh)::DOUBLE AS avg_usage_kwh
FROM energy_customers c LEFT JOIN b ON b.customer_id = c.customer_id
GROUP BY c.customer_id
"""

CHURN_FLAGS_SQL = f"""
WITH a AS ({CUSTOMER_BILLING_ACTIVITY_SQL}),
f AS (
  SELECT a.*, CASE WHEN DATE '2025-01-01' - a.last_bill_date > 90 THEN 1
                   WHEN a.missed_payments >= 2 THEN 1 ELSE 0 END::INT AS is_churned
  FROM a)
SELECT f.customer_id, f.is_churned, CASE WHEN f.is_churned = 1 THEN 'Y' ELSE 'N' END AS churn_flag,
       c.tariff_plan, f.last_bill_date, f.total_bills
FROM f JOIN energy_customers c ON c.customer_id = f.customer_id
"""

RFM_BASE_SQL = f"""
SELECT customer_id, (DATE '2025-01-01' - max(last_bill_date))::INT AS recency,
       sum(bill_count)::BIGINT AS frequency, sum(total_spent)::DECIMAL(30,2) AS monetary_value
FROM ({CUSTOMER_MONTHLY_BILLING_SQL}) GROUP BY customer_id
"""

RFM_QUINTILE_SCORES_SQL = f"""
WITH base AS ({RFM_BASE_SQL}),
s AS (
  SELECT *, ntile(5) OVER (ORDER BY recency DESC, customer_id)::INT AS r_score,
            ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
            ntile(5) OVER (ORDER BY monetary_value, customer_id)::INT AS m_score
  FROM base)
SELECT customer_id, recency, frequency, monetary_value, r_score, f_score, m_score,
       (r_score + f_score + m_score)::INT AS total_rfm_score
FROM s
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, total_rfm_score,
       CASE WHEN total_rfm_score BETWEEN 13 AND 15 THEN 'VIP Loyalist'
            WHEN total_rfm_score BETWEEN 10 AND 12 THEN 'Potential Loyalist'
            WHEN total_rfm_score BETWEEN 7 AND 9 THEN 'At Risk'
            WHEN total_rfm_score BETWEEN 4 AND 6 THEN 'Need Attention'
            ELSE 'Churned / Lost' END AS segment
FROM ({RFM_QUINTILE_SCORES_SQL})
"""

SEGMENT_CAMPAIGN_ACTIONS_SQL = f"""
SELECT customer_id, segment,
       CASE segment WHEN 'VIP Loyalist' THEN 'Offer bundle deals (Gas + Electricity)'
                    WHEN 'Potential Loyalist' THEN 'Give reward points for early bill payment'
                    WHEN 'At Risk' THEN 'Send retention offers'
                    WHEN 'Need Attention' THEN 'Reminders for payment'
                    ELSE 'Win-back campaign' END AS campaign_action
FROM ({RFM_SEGMENTS_SQL})
"""

CUSTOMER_VALUE_CHURN_SEGMENTS_SQL = f"""
SELECT s.customer_id, s.total_rfm_score, f.is_churned,
       CASE WHEN f.is_churned = 1 AND s.total_rfm_score <= 6 THEN 'High Churn Risk'
            WHEN f.is_churned = 1 THEN 'Possible Retention'
            WHEN s.total_rfm_score >= 12 THEN 'Loyal Customer'
            ELSE 'Monitor Closely' END AS churn_segment
FROM ({RFM_QUINTILE_SCORES_SQL}) s JOIN ({CHURN_FLAGS_SQL}) f ON s.customer_id = f.customer_id
"""

# Profile pieces shared by the retention checks: each side aggregated alone.
PROFILE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bills),
bs AS (SELECT customer_id, count(DISTINCT bill_id) AS n_bills, sum(amount) AS sum_bill,
              avg(amount) AS mean_bill_d, sum(amount) AS s_amt, count(amount) AS n_amt,
              max(bill_date) AS last_bill_date, count(DISTINCT bill_date) AS bill_days,
              count(*) FILTER (WHERE paid = false) AS missed
       FROM b GROUP BY customer_id),
ps AS (SELECT customer_id, count(*) AS n_pay, sum(amount) AS sum_paid, count(amount) AS n_pamt,
              count(DISTINCT payment_date) AS pay_days
       FROM payments GROUP BY customer_id),
fl AS ({CHURN_FLAGS_SQL})
SELECT c.customer_id,
       CASE WHEN c.first_name IS NULL AND c.last_name IS NULL THEN NULL
            ELSE concat_ws(' ', c.first_name, c.last_name) END AS customer_name,
       c.tariff_plan, c.region, fl.is_churned AS churned,
       coalesce(bs.n_bills, 0) AS n_bills, bs.sum_bill, bs.n_amt, bs.last_bill_date,
       coalesce(bs.bill_days, 0) AS bill_days,
       coalesce(ps.n_pay, 0) AS n_pay, ps.sum_paid, ps.n_pamt, coalesce(ps.pay_days, 0) AS pay_days,
       coalesce(bs.missed, 0) AS missed
FROM energy_customers c
LEFT JOIN fl ON fl.customer_id = c.customer_id
LEFT JOIN bs ON bs.customer_id = c.customer_id
LEFT JOIN ps ON ps.customer_id = c.customer_id
"""
