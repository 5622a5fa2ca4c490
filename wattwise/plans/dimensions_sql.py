"""Plain SQL statements of the customer dimension jobs, used to check the
DataFrame jobs independently."""

_HWM = "(SELECT coalesce(max(last_updated_at), TIMESTAMP '1900-01-01 00:00:00') FROM customer_dim)"

CUSTOMER_CHANGES_EXTRACT_SQL = f"""
SELECT customer_id, customer_name, email, plan_type, address, last_updated_at
FROM customer_updates WHERE last_updated_at > {_HWM}
"""

# newest staged row per customer; keys whose newest timestamp has two different rows are left out
STAGED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CUSTOMER_CHANGES_EXTRACT_SQL})),
r AS (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY last_updated_at DESC) AS rk,
             count(*) OVER (PARTITION BY customer_id, last_updated_at) AS n FROM d)
SELECT customer_id, customer_name, email, plan_type, address, last_updated_at FROM r WHERE rk = 1 AND n = 1
"""

CUSTOMER_DIM_SCD1_ON_CHANGE_SQL = f"""
SELECT d.customer_key, d.customer_id,
       CASE WHEN s.customer_id IS NOT NULL AND (d.customer_name IS DISTINCT FROM s.customer_name
                 OR d.address IS DISTINCT FROM s.address) THEN s.customer_name ELSE d.customer_name END AS customer_name,
       d.email, d.plan_type,
       CASE WHEN s.customer_id IS NOT NULL AND (d.customer_name IS DISTINCT FROM s.customer_name
                 OR d.address IS DISTINCT FROM s.address) THEN s.address ELSE d.address END AS address,
       d.start_date, d.end_date, d.current_flag,
       CASE WHEN s.customer_id IS NOT NULL AND (d.customer_name IS DISTINCT FROM s.customer_name
                 OR d.address IS DISTINCT FROM s.address) THEN s.last_updated_at ELSE d.last_updated_at END
         AS last_updated_at
FROM customer_dim d LEFT JOIN ({STAGED_SQL}) s ON s.customer_id = d.customer_id
"""

CUSTOMER_DIM_MULTIPLE_CURRENT_SQL = """
SELECT customer_id, count(*) FILTER (WHERE current_flag = 'Y')::BIGINT AS current_count
FROM customer_dim GROUP BY customer_id HAVING count(*) FILTER (WHERE current_flag = 'Y') > 1
"""

_CURRENT = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_key DESC) AS rn
                FROM customer_dim WHERE current_flag = 'Y') WHERE rn = 1)
"""


def _scd2_sql(tracked, open_end):
    diff = " OR ".join(f"c.{a} IS DISTINCT FROM s.{a}" for a in tracked)
    end_open = "DATE '9999-12-31'" if open_end else "NULL::DATE"
    end_kept = "d.end_date" if open_end else "CASE WHEN d.end_date = DATE '9999-12-31' THEN NULL ELSE d.end_date END"
    return f"""
WITH s AS ({STAGED_SQL}),
chg AS (SELECT s.*, c.customer_id IS NULL AS is_new FROM s LEFT JOIN {_CURRENT} c ON c.customer_id = s.customer_id
        WHERE c.customer_id IS NULL OR {diff}),
ck AS (SELECT customer_id FROM chg WHERE NOT is_new),
kept AS (
  SELECT d.customer_key, d.customer_id, d.customer_name, d.email, d.plan_type, d.address, d.start_date,
         CASE WHEN ck.customer_id IS NOT NULL AND d.current_flag = 'Y' THEN DATE '2024-12-31' ELSE {end_kept} END
           AS end_date,
         CASE WHEN ck.customer_id IS NOT NULL AND d.current_flag = 'Y' THEN 'N' ELSE d.current_flag END AS current_flag,
         d.last_updated_at
  FROM customer_dim d LEFT JOIN ck ON ck.customer_id = d.customer_id
  WHERE NOT (ck.customer_id IS NOT NULL AND d.current_flag = 'Y' AND d.start_date = DATE '2025-01-01')),
new AS (
  SELECT (SELECT max(customer_key) FROM customer_dim) + row_number() OVER (ORDER BY customer_id) AS customer_key,
         customer_id, customer_name, email, plan_type, address, DATE '2025-01-01' AS start_date,
         {end_open} AS end_date, 'Y' AS current_flag, last_updated_at
  FROM chg)
SELECT * FROM kept UNION ALL SELECT * FROM new
"""


CUSTOMER_DIM_SCD2_LOAD_SQL = _scd2_sql(["customer_name", "address"], open_end=True)
CUSTOMER_DIM_SCD2_NULL_END_SQL = _scd2_sql(["customer_name", "email", "plan_type", "address"], open_end=False)

CUSTOMER_DIM_SCD1_UPSERT_SQL = f"""
WITH s AS ({STAGED_SQL})
SELECT d.customer_key, d.customer_id,
       CASE WHEN s.last_updated_at > d.last_updated_at THEN s.customer_name ELSE d.customer_name END AS customer_name,
       CASE WHEN s.last_updated_at > d.last_updated_at THEN s.email ELSE d.email END AS email,
       CASE WHEN s.last_updated_at > d.last_updated_at THEN s.plan_type ELSE d.plan_type END AS plan_type,
       CASE WHEN s.last_updated_at > d.last_updated_at THEN s.address ELSE d.address END AS address,
       d.start_date, d.end_date, d.current_flag,
       CASE WHEN s.last_updated_at > d.last_updated_at THEN s.last_updated_at ELSE d.last_updated_at END
         AS last_updated_at,
       CASE WHEN s.last_updated_at > d.last_updated_at THEN TIMESTAMP '2025-01-01 00:00:00' END AS inserted_at
FROM customer_dim d LEFT JOIN s ON s.customer_id = d.customer_id
UNION ALL
SELECT (SELECT max(customer_key) FROM customer_dim) + row_number() OVER (ORDER BY s.customer_id),
       s.customer_id, s.customer_name, s.email, s.plan_type, s.address, DATE '2025-01-01', NULL::DATE, 'Y',
       s.last_updated_at, TIMESTAMP '2025-01-01 00:00:00'
FROM s WHERE s.customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)
"""
