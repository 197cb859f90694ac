"""Reference SQL (DuckDB dialect) for the order milestone fact, used by the tests."""

from riverbed.plans.orders_sql import ORDER_DOCUMENTS

ORDER_MILESTONES = ORDER_DOCUMENTS + """
, records AS (SELECT * FROM fields WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
win AS (
  SELECT order_id, lower(status) AS current_status FROM records
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingestion_timestamp, file_name, file_row_number, coalesce(element_index, -1)) = 1),
times AS (
  SELECT order_id, min(updated_at) AS placed_at, min(updated_at) FILTER (lower(status) = 'open') AS open_at,
         min(updated_at) FILTER (lower(status) = 'closed') AS closed_at, min(updated_at) FILTER (lower(status) = 'cancelled') AS cancelled_at
  FROM records GROUP BY order_id)
SELECT times.*, current_status, (epoch_us(closed_at) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_close
FROM times JOIN win USING (order_id)
"""
