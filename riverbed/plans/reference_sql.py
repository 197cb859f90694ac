"""Reference SQL (DuckDB dialect) for the reference-data jobs, used by the tests."""

from riverbed.plans.orders_sql import ORDER_DOCUMENTS

PAYMENT_FEES = """
SELECT c.charge_id AS payment_id, CAST(c.order_id AS VARCHAR) AS order_id, c.payment_method_code,
       coalesce(m.payment_method_name, 'UNMAPPED_METHOD') AS payment_method_name,
       CAST(c.amount AS DECIMAL(12,2)) AS payment_amount,
       CAST(c.amount * coalesce(m.fee_percentage, 0) AS DECIMAL(17,5)) AS fee_amount
FROM charges c LEFT JOIN payment_methods m ON c.payment_method_code = m.payment_method_code
"""

PAYMENT_METHOD_LOOKUP = """
SELECT c.charge_id, c.payment_method_code, coalesce(m.payment_method_name, 'UNMAPPED') AS method_name,
       CASE WHEN m.payment_method_name IS NULL THEN 'MISSING_LOOKUP_METHOD_NAME' END AS method_name_warning
FROM charges c LEFT JOIN payment_methods m ON c.payment_method_code = m.payment_method_code
"""

#: Store versions from the location extracts (CTE ``snap``).
_SNAPSHOT = """
ex AS (SELECT DISTINCT extracted_at FROM locations),
firsts AS (SELECT location_id, min(extracted_at) AS f FROM locations GROUP BY 1),
grid AS (SELECT f.location_id, e.extracted_at FROM firsts f JOIN ex e ON e.extracted_at >= f.f),
full_grid AS (
  SELECT g.location_id, g.extracted_at, l.location_id IS NOT NULL AS present,
         l.location_name, l.store_manager_id, l.region, l.is_open
  FROM grid g LEFT JOIN locations l ON g.location_id = l.location_id AND g.extracted_at = l.extracted_at),
lagged AS (
  SELECT *, lag(present) OVER w AS pp, lag(location_name) OVER w AS pn, lag(store_manager_id) OVER w AS pm,
         lag(region) OVER w AS pr, lag(is_open) OVER w AS po
  FROM full_grid WINDOW w AS (PARTITION BY location_id ORDER BY extracted_at)),
marks AS (
  SELECT *, present AND (pp IS NULL OR NOT pp OR location_name IS DISTINCT FROM pn
                         OR store_manager_id IS DISTINCT FROM pm OR region IS DISTINCT FROM pr
                         OR is_open IS DISTINCT FROM po) AS opens
  FROM lagged),
ends AS (
  SELECT *, lead(extracted_at) OVER (PARTITION BY location_id ORDER BY extracted_at) AS valid_to
  FROM marks WHERE opens OR NOT present),
snap AS (
  SELECT location_id, extracted_at AS valid_from, valid_to, location_name, store_manager_id, region, is_open
  FROM ends WHERE opens)
"""

LOCATION_SNAPSHOT_HISTORY = "WITH " + _SNAPSHOT + "SELECT * FROM snap"

LOCATION_CHANGE_FEED = """
WITH ex AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS ord
            FROM (SELECT DISTINCT extracted_at FROM locations)),
l AS (SELECT l.*, ex.ord FROM locations l JOIN ex USING (extracted_at)),
pairs AS (
  SELECT coalesce(a.location_id, b.location_id) AS location_id, coalesce(a.ord, b.ord + 1) AS ord,
         a.location_id IS NOT NULL AS in_a, b.location_id IS NOT NULL AS in_b,
         (a.location_code IS NOT DISTINCT FROM b.location_code AND a.location_name IS NOT DISTINCT FROM b.location_name
          AND a.location_type IS NOT DISTINCT FROM b.location_type
          AND a.store_manager_id IS NOT DISTINCT FROM b.store_manager_id
          AND a.region IS NOT DISTINCT FROM b.region AND a.is_open IS NOT DISTINCT FROM b.is_open
          AND a.opened_on IS NOT DISTINCT FROM b.opened_on) AS same,
         a.location_name AS an, a.store_manager_id AS am, a.region AS ar, a.is_open AS ao,
         b.location_name AS bn, b.store_manager_id AS bm, b.region AS br, b.is_open AS bo
  FROM l a FULL OUTER JOIN l b ON a.location_id = b.location_id AND a.ord = b.ord + 1),
ev AS (
  SELECT location_id, ord, 'DELETE' AS action, false AS is_update, bn AS location_name, bm AS store_manager_id,
         br AS region, bo AS is_open FROM pairs WHERE in_b AND NOT in_a
  UNION ALL SELECT location_id, ord, 'INSERT', false, an, am, ar, ao FROM pairs WHERE in_a AND NOT in_b
  UNION ALL SELECT location_id, ord, 'DELETE', true, bn, bm, br, bo FROM pairs WHERE in_a AND in_b AND NOT same
  UNION ALL SELECT location_id, ord, 'INSERT', true, an, am, ar, ao FROM pairs WHERE in_a AND in_b AND NOT same)
SELECT ev.location_id, ex.extracted_at, action, is_update, location_name, store_manager_id, region, is_open
FROM ev JOIN ex ON ev.ord = ex.ord
"""

ORDER_STORE_AS_OF = ORDER_DOCUMENTS + "," + _SNAPSHOT + """
SELECT s.order_id, s.store_id, v.region, v.store_manager_id, v.is_open
FROM staged s LEFT JOIN snap v ON TRY_CAST(s.store_id AS BIGINT) = v.location_id
 AND v.valid_from <= s.created_at_utc AND s.created_at_utc < coalesce(v.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
"""

RESOLVE_LOCATION_KEYS = ORDER_DOCUMENTS + "," + _SNAPSHOT + """
SELECT s.order_id,
       coalesce(md5(CAST(v.location_id AS VARCHAR) || '-' || strftime(v.valid_from, '%Y-%m-%d %H:%M:%S.%f')), '-1')
         AS location_sk,
       CASE WHEN v.location_id IS NULL THEN 'MISSING_SURROGATE_KEY_store_id' END AS location_sk_warning
FROM staged s LEFT JOIN snap v ON TRY_CAST(s.store_id AS BIGINT) = v.location_id
 AND v.valid_from <= s.created_at_utc AND s.created_at_utc < coalesce(v.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
"""

CATEGORY_PARENT_LOOKUP = """
SELECT category,
       CASE WHEN contains(category, ' > ') THEN split_part(category, ' > ', 1) ELSE 'UNMAPPED_PARENT' END
         AS parent_category,
       CASE WHEN contains(category, ' > ') THEN NULL ELSE 'ORPHANED_CHILD_NODE' END AS parent_category_warning
FROM (SELECT DISTINCT category FROM stock_levels WHERE category IS NOT NULL)
"""

CURRENCY_SCD1_MERGE = """
WITH ev AS (
  SELECT currency_code, conversion_rate, seq, action, changed_at,
         CASE WHEN action = 'DELETE' THEN 0 ELSE 1 END AS sub FROM fx_feed),
ins AS (SELECT DISTINCT currency_code FROM ev WHERE action = 'INSERT'),
last_ev AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY seq DESC, sub DESC) = 1),
last_ins AS (
  SELECT * FROM ev WHERE action = 'INSERT'
  QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY seq DESC) = 1)
SELECT i.currency_code, li.conversion_rate, le.action = 'DELETE' AS is_deleted, le.seq AS last_seq,
       le.changed_at AS last_changed_at
FROM ins i JOIN last_ev le USING (currency_code) JOIN last_ins li USING (currency_code)
"""

CUSTOMER_SEGMENT_TRAIL = ORDER_DOCUMENTS + """
, o AS (
  SELECT s.customer_id, s.order_id, s.created_at_utc, coalesce(s.total_price_usd, 0) AS amount
  FROM staged s WHERE s.order_status <> 'cancelled'
    AND s.customer_id IN (SELECT CAST(customer_id AS VARCHAR) FROM customer_feed)),
r AS (
  SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY created_at_utc, order_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         row_number() OVER (PARTITION BY customer_id ORDER BY created_at_utc, order_id) AS i
  FROM o),
seg AS (
  SELECT *, CASE WHEN running >= 1000 THEN 'VIP' WHEN running >= 100 THEN 'Active' ELSE 'Occasional' END AS s,
         lag(CASE WHEN running >= 1000 THEN 'VIP' WHEN running >= 100 THEN 'Active' ELSE 'Occasional' END)
           OVER (PARTITION BY customer_id ORDER BY i) AS prev
  FROM r)
SELECT customer_id, s AS customer_segment, created_at_utc AS changed_at FROM seg
WHERE i = 1 OR s <> prev
"""
