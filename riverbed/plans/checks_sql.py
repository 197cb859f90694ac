"""Reference SQL (DuckDB dialect) for the data-quality jobs, used by the tests."""

from riverbed.plans.customers_sql import HISTORY_CTES
from riverbed.plans.orders_sql import ORDER_DOCUMENTS

_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_EMAIL = "regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')"
_STATUSES = "('succeeded', 'failed', 'pending', 'refunded')"

CHARGE_QUALITY_SPLIT = """
SELECT charge_id, order_id, amount, status,
       CASE WHEN coalesce(order_id IS NOT NULL AND amount BETWEEN -100000 AND 100000, false) THEN NULL
            ELSE 'FAILED_QUALITY_CHECK' END AS dlq_reason
FROM charges
"""

RULE_FAILURE_COUNTS = f"""
SELECT 'order_id_NOT_NULL' AS rule_name, count(*) FILTER (WHERE order_id IS NOT NULL) AS passed,
       count(*) FILTER (WHERE order_id IS NULL) AS failed FROM charges
UNION ALL
SELECT 'amount_IN_RANGE', count(*) FILTER (WHERE coalesce(amount BETWEEN -100000 AND 100000, false)),
       count(*) FILTER (WHERE NOT coalesce(amount BETWEEN -100000 AND 100000, false)) FROM charges
UNION ALL
SELECT 'status_IN_DOMAIN', count(*) FILTER (WHERE coalesce(status IN {_STATUSES}, false)),
       count(*) FILTER (WHERE NOT coalesce(status IN {_STATUSES}, false)) FROM charges
"""
RULE_FAILURE_COUNTS = ("SELECT rule_name, passed, failed, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END "
                       "AS status FROM (" + RULE_FAILURE_COUNTS + ")")

ORDER_RULE_SPLIT = ORDER_DOCUMENTS + """
SELECT order_id, total_amount AS order_total, subtotal, tax_amount, shipping_amount,
       CAST(created_at AS DATE) AS order_date,
       CASE WHEN coalesce(total_amount = subtotal + tax_amount + shipping_amount
                          AND CAST(created_at AS DATE) <= DATE '2026-01-01', false)
            THEN NULL ELSE 'ORDER_RULE_VIOLATION' END AS dlq_reason
FROM chosen
"""

CUSTOMER_RULE_SPLIT = f"""
SELECT customer_id, updated_at, age, email,
       CASE WHEN coalesce(age >= 18 AND {_EMAIL}, false) THEN NULL
            ELSE 'CUSTOMER_RULE_VIOLATION_LOYALTY' END AS dlq_reason
FROM customer_feed
"""

PAYMENT_AMOUNT_CHECK = ORDER_DOCUMENTS + """
SELECT c.charge_id, c.order_id, c.amount, c.status,
       CASE WHEN coalesce(c.amount = s.total_price_usd, false) THEN NULL ELSE 'PAYMENT_AMOUNT_MISMATCH' END
         AS dlq_reason
FROM charges c LEFT JOIN staged s ON CAST(c.order_id AS VARCHAR) = s.order_id
"""

INVENTORY_RULE_SPLIT = f"""
WITH t AS (
  SELECT sku_id, warehouse_id, snapshot_date, {_INT.format(c='quantity_on_hand')} AS quantity_on_hand,
         {_INT.format(c='reorder_point')} AS reorder_point, {_INT.format(c='max_capacity')} AS max_capacity
  FROM stock_levels)
SELECT *, CASE WHEN coalesce(quantity_on_hand >= 0 AND reorder_point < max_capacity, false) THEN NULL
               ELSE 'INVENTORY_RULE_VIOLATION' END AS dlq_reason
FROM t
"""

RETURN_RULE_SPLIT = ORDER_DOCUMENTS + """
, r AS (SELECT order_id, doc, unnest(json_extract(doc, '$.refunds[*]')) AS ref FROM chosen),
t AS (
  SELECT order_id, TRY_CAST(json_extract_string(ref, '$.line_id') AS INTEGER) AS line_id,
         TRY_CAST(json_extract_string(ref, '$.quantity') AS INTEGER) AS returned_quantity,
         (SELECT TRY_CAST(json_extract_string(li, '$.quantity') AS INTEGER)
            FROM (SELECT unnest(json_extract(doc, '$.line_items[*]')) AS li)
            WHERE TRY_CAST(json_extract_string(li, '$.line_id') AS INTEGER)
                  = TRY_CAST(json_extract_string(ref, '$.line_id') AS INTEGER) LIMIT 1) AS purchased_quantity,
         json_extract_string(ref, '$.reason') AS return_reason
  FROM r)
SELECT *, CASE WHEN coalesce(returned_quantity <= purchased_quantity AND length(return_reason) >= 1, false)
               THEN NULL ELSE 'RETURN_POLICY_VIOLATION' END AS dlq_reason
FROM t
"""

PROMOTION_RULE_SPLIT = ORDER_DOCUMENTS + """
, p AS (
  SELECT order_id, json_extract_string(doc, '$.promotion.code') AS code,
         TRY_CAST(json_extract_string(doc, '$.promotion.discount_percentage') AS DECIMAL(5,2)) AS discount_percentage,
         TRY_CAST(json_extract_string(doc, '$.promotion.starts_on') AS DATE) AS start_date,
         TRY_CAST(json_extract_string(doc, '$.promotion.ends_on') AS DATE) AS end_date
  FROM chosen WHERE json_type(doc, '$.promotion') = 'OBJECT')
SELECT *, CASE WHEN coalesce(start_date <= end_date AND discount_percentage > 0 AND discount_percentage <= 100,
                             false) THEN NULL ELSE 'PROMOTION_RULE_VIOLATION' END AS dlq_reason
FROM p
"""

ORDER_LINK_CHECK = ORDER_DOCUMENTS + """
, lt AS (
  SELECT order_id, customer_id, subtotal,
         CAST(coalesce((SELECT sum(TRY_CAST(json_extract_string(li, '$.quantity') AS INTEGER)
                                   * TRY_CAST(json_extract_string(li, '$.unit_price') AS DECIMAL(12,2))
                                   - TRY_CAST(json_extract_string(li, '$.discount_amount') AS DECIMAL(12,2)))
                        FROM (SELECT unnest(json_extract(doc, '$.line_items[*]')) AS li)), 0) AS DECIMAL(38,2))
           AS lines_total
  FROM chosen),
known AS (SELECT DISTINCT customer_id AS k FROM customer_feed)
SELECT order_id, customer_id, subtotal, lines_total,
       CASE WHEN coalesce(k.k IS NOT NULL AND subtotal = lines_total, false) THEN NULL
            ELSE 'ORDER_LINK_VIOLATION' END AS dlq_reason
FROM lt LEFT JOIN known k ON lt.customer_id = k.k
"""

KEY_CHECKS = """
SELECT 'unique' AS test, charge_id AS value, count(*) AS occurrences FROM charges
WHERE charge_id IS NOT NULL GROUP BY charge_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', NULL, count(*) FROM charges WHERE charge_id IS NULL HAVING count(*) > 0
"""

ACCEPTED_VALUES_CHECK = f"""
SELECT status, count(*) AS rows FROM charges
WHERE status IS NOT NULL AND status NOT IN {_STATUSES} GROUP BY status
"""

RELATIONSHIP_CHECK = ORDER_DOCUMENTS + """
SELECT order_id, count(*) AS charges FROM charges c
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fields f WHERE f.order_id = c.order_id)
GROUP BY order_id
"""

RANGE_CHECK = f"""
SELECT sku_id, warehouse_id, snapshot_date, {_INT.format(c='quantity_on_hand')} AS quantity_on_hand
FROM stock_levels
WHERE upper(is_active) = 'Y' AND {_INT.format(c='quantity_on_hand')} < 0
"""

TEXT_PATTERN_CHECK = f"""
SELECT customer_id, updated_at, 'country_code' AS column_name, country_code AS value, 'error' AS severity
FROM customer_feed WHERE country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[A-Z]{{2}}')
UNION ALL
SELECT customer_id, updated_at, 'email', email, 'warn'
FROM customer_feed WHERE email IS NOT NULL AND NOT {_EMAIL}
"""

NULL_COMPLETENESS = """
WITH c AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE first_name IS NULL) AS first_name,
         count(*) FILTER (WHERE last_name IS NULL) AS last_name, count(*) FILTER (WHERE email IS NULL) AS email,
         count(*) FILTER (WHERE phone IS NULL) AS phone, count(*) FILTER (WHERE card_number IS NULL) AS card_number,
         count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE accepts_marketing IS NULL) AS accepts_marketing
  FROM customer_feed),
u AS (UNPIVOT c ON first_name, last_name, email, phone, card_number, age, region, accepts_marketing
      INTO NAME column_name VALUE nulls)
SELECT column_name, rows, nulls,
       CASE WHEN rows > 0 THEN CAST(round(CAST(nulls AS DECIMAL(38,6)) * 100 / rows, 2) AS DECIMAL(5,2)) END
         AS null_percent,
       CASE WHEN rows > 0 AND round(CAST(nulls AS DECIMAL(38,6)) * 100 / rows, 2) > 1.0 THEN 'FAIL' ELSE 'PASS' END
         AS status
FROM u
"""

QUALITY_SCORECARD = """
SELECT count(*) AS rows,
       100.0 * sum((charge_id IS NULL)::INT + (order_id IS NULL)::INT + (amount IS NULL)::INT
                   + (currency IS NULL)::INT + (status IS NULL)::INT + (c.payment_method_code IS NULL)::INT
                   + (created_at IS NULL)::INT) / (count(*) * 7.0) AS null_percent,
       1.0 - count(DISTINCT charge_id) / count(*)::DOUBLE AS duplicate_rate,
       100.0 * count(*) FILTER (WHERE m.payment_method_code IS NULL) / count(*)::DOUBLE AS unmapped_percent,
       100.0 * count(*) FILTER (WHERE coalesce(c.order_id IS NOT NULL
                                      AND c.amount BETWEEN -100000 AND 100000, false)) / count(*)::DOUBLE AS score
FROM charges c LEFT JOIN payment_methods m ON c.payment_method_code = m.payment_method_code
"""

RUN_CHECKS = ORDER_DOCUMENTS.replace("WITH raw AS", "WITH RECURSIVE raw AS") + "," + \
    HISTORY_CTES + f"""
, t AS (
  SELECT 'charges_charge_id_unique' AS test_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT charge_id FROM charges WHERE charge_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'charges_status_accepted', 'warn',
         (SELECT count(DISTINCT status) FROM charges WHERE status NOT IN {_STATUSES})
  UNION ALL
  SELECT 'charges_order_id_relationship', 'error',
         (SELECT count(DISTINCT order_id) FROM charges c WHERE order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM fields f WHERE f.order_id = c.order_id))
  UNION ALL
  SELECT 'stock_quantity_positive', 'warn',
         (SELECT count(*) FROM stock_levels WHERE upper(is_active) = 'Y'
            AND {_INT.format(c='quantity_on_hand')} < 0)
  UNION ALL
  SELECT 'customer_single_current', 'error',
         (SELECT count(*) FROM (SELECT customer_id FROM hist WHERE is_current GROUP BY 1 HAVING count(*) > 1)))
SELECT test_name, severity, failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE upper(severity) END AS status FROM t
"""

_DEC = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        "THEN TRY_CAST(trim({c}) AS DECIMAL(12,2)) END")

CONFORM_INVENTORY_TYPES = f"""
SELECT sku_id, warehouse_id, {_INT.format(c='quantity_on_hand')} AS quantity_on_hand,
       {_INT.format(c='reorder_point')} AS reorder_point, {_INT.format(c='max_capacity')} AS max_capacity,
       {_DEC.format(c='unit_cost')} AS unit_cost,
       TRY_CAST(strptime(trim(snapshot_date), '%Y-%m-%d') AS DATE) AS snapshot_date,
       timezone('America/New_York', ingestion_timestamp) AS ingestion_local
FROM stock_levels
"""
