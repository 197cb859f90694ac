"""Reference SQL (DuckDB dialect) for the curated-orders jobs, used by the tests."""

from riverbed.plans.orders_sql import ORDER_DOCUMENTS

#: Mergeable records and the winner of each order over a filtered set.
_WINNERS = """
, records AS (
  SELECT *, coalesce(is_deleted, false) AS del FROM fields
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL {where}),
win AS (
  SELECT order_id, customer_id, status, total_amount, del AS is_deleted,
         updated_at AS source_updated_at, created_at AS order_created_at
  FROM records
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingestion_timestamp ASC,
          file_name ASC, file_row_number ASC, coalesce(element_index, -1) ASC) = 1)
"""


def _winners(where: str = "") -> str:
    return ORDER_DOCUMENTS + _WINNERS.format(where=where)


ORDER_CDC_MERGE = _winners() + "SELECT *, 'SHOPIFY_ORDERS' AS source_system FROM win"
REBUILD_CURATED_ORDERS = ORDER_CDC_MERGE
REPROCESS_FROM_WATERMARK = ORDER_CDC_MERGE
RESTORE_ORDERS_AS_OF = (_winners("AND ingestion_timestamp <= TIMESTAMPTZ '2025-10-15 00:00:00+00'")
                        + "SELECT *, 'SHOPIFY_ORDERS' AS source_system FROM win")

_REPLAY = ORDER_DOCUMENTS + """
, records AS (
  SELECT *, coalesce(is_deleted, false) AS del FROM fields
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingestion_timestamp ASC,
            file_name ASC, file_row_number ASC, coalesce(element_index, -1) ASC) AS rn
  FROM records WHERE ingestion_timestamp < TIMESTAMPTZ '2025-10-01 00:00:00+00'),
state AS (SELECT * FROM ranked WHERE rn = 1),
rep AS (
  SELECT * FROM records WHERE {replay_filter}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingestion_timestamp ASC,
          file_name ASC, file_row_number ASC, coalesce(element_index, -1) ASC) = 1)
SELECT coalesce(s.order_id, r.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN r.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN s.order_id IS NULL OR r.updated_at > s.updated_at THEN r.status ELSE s.status END AS status,
       CASE WHEN s.order_id IS NULL OR r.updated_at > s.updated_at THEN r.total_amount ELSE s.total_amount END
         AS total_amount,
       CASE WHEN s.order_id IS NULL OR r.updated_at > s.updated_at THEN r.del ELSE s.del END AS is_deleted,
       CASE WHEN s.order_id IS NULL OR r.updated_at > s.updated_at THEN r.updated_at ELSE s.updated_at END
         AS source_updated_at,
       CASE WHEN s.order_id IS NULL THEN r.created_at ELSE s.created_at END AS order_created_at,
       CASE WHEN s.order_id IS NULL THEN '{insert_source}' ELSE 'SHOPIFY_ORDERS' END AS source_system
FROM state s FULL OUTER JOIN rep r ON s.order_id = r.order_id
"""

REPLAY_ORDER_RANGE = _REPLAY.format(
    replay_filter="updated_at BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' "
                  "AND TIMESTAMPTZ '2025-09-30 23:59:59.999999+00'",
    insert_source="REPLAY_SHOPIFY_ORDERS")

REPLAY_ORDER_FILE = _REPLAY.format(
    replay_filter="""file_name = (
      SELECT file_name FROM (
        SELECT file_name, min(ingestion_timestamp) AS first_load, count(DISTINCT file_row_number) AS n
        FROM order_payloads GROUP BY file_name)
      WHERE CAST(first_load AS DATE) = DATE '2025-10-01'
      ORDER BY n DESC, file_name ASC LIMIT 1)""",
    insert_source="FILE_REPLAY")

REPLAY_FAILED_BATCHES = ORDER_DOCUMENTS + """
, records AS (SELECT * FROM fields WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
b AS (SELECT * FROM batch_runs WHERE status = 'FAILED' AND starts_with(pipeline_id, 'orders_cdc'))
SELECT b.batch_id, b.pipeline_id, 'REPLAYED' AS status,
       (SELECT count(*) FROM records r WHERE r.ingestion_timestamp > b.low_watermark
          AND (b.high_watermark IS NULL OR r.ingestion_timestamp <= b.high_watermark)) AS records
FROM b
"""

WATERMARK_INCREMENTAL_READ = """
WITH RECURSIVE runs AS (
  SELECT CAST(d AS TIMESTAMPTZ) AS run_at,
         CASE WHEN day(d) = 13 THEN 'FAILED' ELSE 'COMPLETED' END AS status,
         row_number() OVER (ORDER BY d) AS i
  FROM (SELECT unnest(generate_series(DATE '2025-07-02', DATE '2026-01-31', INTERVAL 1 DAY)) AS d)),
walk(i, run_at, status, low, high, n) AS (
  SELECT r.i, r.run_at, r.status, TIMESTAMPTZ '1970-01-01 00:00:00+00',
         (SELECT max(ingestion_timestamp) FROM order_payloads
            WHERE ingestion_timestamp > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND ingestion_timestamp <= r.run_at),
         (SELECT count(*) FROM order_payloads
            WHERE ingestion_timestamp > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND ingestion_timestamp <= r.run_at)
  FROM runs r WHERE r.i = 1
  UNION ALL
  SELECT r.i, r.run_at, r.status, nl.low,
         (SELECT max(ingestion_timestamp) FROM order_payloads
            WHERE ingestion_timestamp > nl.low AND ingestion_timestamp <= r.run_at),
         (SELECT count(*) FROM order_payloads WHERE ingestion_timestamp > nl.low AND ingestion_timestamp <= r.run_at)
  FROM walk w JOIN runs r ON r.i = w.i + 1,
       LATERAL (SELECT CASE WHEN w.status = 'COMPLETED' THEN coalesce(w.high, w.low) ELSE w.low END AS low) nl)
SELECT run_at, low AS low_watermark, coalesce(high, low) AS high_watermark, n AS rows_read, status
FROM walk
"""

#: What became of each quarantined record.
REPLAY_QUARANTINE = """
WITH texts AS (
  SELECT DISTINCT record_id, quarantined_at, try(json(coalesce(corrected_payload, raw_payload))) AS j FROM quarantined_orders WHERE is_fixed),
docs AS (
  SELECT record_id, quarantined_at, j IS NULL AS malformed,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS doc
  FROM texts),
checked AS (
  SELECT record_id, quarantined_at,
         CASE WHEN malformed THEN 'MALFORMED_JSON'
              WHEN TRY_CAST(json_extract_string(doc, '$.order_id') AS BIGINT) IS NULL THEN 'MISSING_ORDER_ID'
              WHEN TRY_CAST(json_extract_string(doc, '$.updated_at') AS TIMESTAMPTZ) IS NULL THEN 'INVALID_UPDATED_AT' END AS error
  FROM docs),
records AS (SELECT record_id, quarantined_at, min(error) AS error FROM checked GROUP BY 1, 2)
SELECT q.record_id, q.quarantined_at, q.validation_error,
       CASE WHEN q.is_fixed IS NOT TRUE THEN 'NOT_FIXED' WHEN r.record_id IS NOT NULL AND r.error IS NULL THEN 'REPLAYED'
            ELSE 'STILL_QUARANTINED' END AS replay_status,
       r.error AS remaining_error
FROM quarantined_orders q LEFT JOIN records r ON r.record_id = q.record_id AND r.quarantined_at = q.quarantined_at
"""
