"""Reference SQL (DuckDB dialect) for order batches that fail and are replayed, used by the tests."""

from riverbed.plans.orders_sql import ORDER_DOCUMENTS

#: The table is worked out anew after each batch that touches an order, then compared with the one before.
RECOVERY_DRILL = ORDER_DOCUMENTS + """
, days AS (SELECT day, row_number() OVER (ORDER BY day) % 5 = 0 AS failed FROM (SELECT DISTINCT CAST(ingestion_timestamp AS DATE) AS day FROM order_payloads)),
batches AS (SELECT *, row_number() OVER (ORDER BY failed, day) AS n FROM days),
records AS (
  SELECT f.*, n, coalesce(is_deleted, false) AS del FROM fields f JOIN batches ON day = CAST(ingestion_timestamp AS DATE)
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
states AS (
  SELECT p.n, p.order_id, row(customer_id, status, total_amount, del, updated_at, created_at) AS state
  FROM (SELECT DISTINCT order_id, n FROM records) p JOIN records r ON r.order_id = p.order_id AND r.n <= p.n
  QUALIFY row_number() OVER (PARTITION BY p.order_id, p.n
          ORDER BY updated_at DESC, ingestion_timestamp, file_name, file_row_number, coalesce(element_index, -1)) = 1),
changes AS (SELECT n, state, lag(state) OVER (PARTITION BY order_id ORDER BY n) AS before, row_number() OVER (PARTITION BY order_id ORDER BY n) AS i FROM states),
counts AS (SELECT n, count(*) FILTER (i = 1) AS inserted, count(*) FILTER (i > 1 AND state IS DISTINCT FROM before) AS updated FROM changes GROUP BY n)
SELECT day AS batch_day, CASE WHEN failed THEN 'REPLAYED' ELSE 'COMPLETED' END AS status,
       (SELECT count(*) FROM records r WHERE r.n = b.n) AS rows_extracted, coalesce(inserted, 0) AS rows_inserted, coalesce(updated, 0) AS rows_updated
FROM batches b LEFT JOIN counts USING (n)
"""
