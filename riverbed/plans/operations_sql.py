"""Reference SQL (DuckDB dialect) for the operational reports, used by the tests.

All reports use the fixed report time 2025-12-31 12:00:00 UTC.
"""

from riverbed.plans.customers_sql import LATE_ARRIVING_CUSTOMERS

_T = "TIMESTAMPTZ '2025-12-31 12:00:00+00'"

SENSITIVE_ACCESS = f"""
SELECT query_id, user_name, role_name, start_time FROM query_log
WHERE start_time >= {_T} - INTERVAL 30 DAY AND start_time <= {_T}
  AND coalesce(contains(array_to_string(base_objects_accessed, ','), 'PII_DATA'), false)
"""

EMPTY_QUERY_PROBES = f"""
SELECT user_name, role_name, database_name, schema_name, count(*) AS empty_queries FROM query_log
WHERE execution_status = 'SUCCESS' AND rows_produced = 0
  AND start_time >= {_T} - INTERVAL 7 DAY AND start_time <= {_T}
GROUP BY ALL HAVING count(*) > 50 ORDER BY empty_queries DESC
"""

SLOWEST_QUERIES = f"""
SELECT query_id, user_name, warehouse_name,
       CAST(round(CAST(total_elapsed_time AS DECIMAL(38,3)) / 1000, 2) AS DECIMAL(20,2)) AS elapsed_seconds,
       CASE WHEN partitions_total <> 0
            THEN CAST(round(CAST(partitions_scanned AS DECIMAL(38,6)) * 100 / partitions_total, 1) AS DECIMAL(8,1))
       END AS partition_scan_pct
FROM query_log
WHERE start_time >= {_T} - INTERVAL 30 DAY AND start_time <= {_T} AND total_elapsed_time > 60000
ORDER BY total_elapsed_time DESC, query_id LIMIT 20
"""

TEAM_COST = f"""
SELECT team, CAST(round(c, 2) AS DECIMAL(20,2)) AS credits, CAST(round(c * 3.00, 2) AS DECIMAL(20,2)) AS cost
FROM (SELECT coalesce(split_part(warehouse_name, '_', 2), '') AS team, sum(credits_used_cloud_services) AS c
      FROM query_log WHERE start_time >= {_T} - INTERVAL 1 MONTH AND start_time <= {_T} GROUP BY 1)
ORDER BY credits DESC, team
"""

LOAD_LATENCY = f"""
SELECT pipe_name, file_name, status, last_load_time,
       date_diff('second', date_trunc('second', file_last_modified), date_trunc('second', last_load_time))
         AS latency_seconds
FROM file_loads WHERE last_load_time >= {_T} - INTERVAL 7 DAY AND last_load_time <= {_T}
"""

LOAD_THROUGHPUT = f"""
SELECT pipe_name, count(*) AS files, sum(row_count) AS rows_loaded,
       avg(epoch_us({_T}) - epoch_us(last_load_time)) / 1e6 AS mean_seconds_since_load
FROM file_loads WHERE last_load_time >= {_T} - INTERVAL 24 HOUR AND last_load_time <= {_T} GROUP BY 1
"""

LOAD_HEALTH = f"""
SELECT in_progress, failed_last_day, CASE WHEN in_progress > 100 THEN 'UNHEALTHY' ELSE 'HEALTHY' END AS status
FROM (SELECT count(*) FILTER (WHERE status = 'LOAD_IN_PROGRESS' AND file_last_modified >= {_T} - INTERVAL 1 HOUR
                              AND file_last_modified <= {_T}) AS in_progress,
             count(*) FILTER (WHERE status = 'LOAD_FAILED' AND last_load_time >= {_T} - INTERVAL 24 HOUR
                              AND last_load_time <= {_T}) AS failed_last_day
      FROM file_loads)
"""

TASK_HISTORY = f"""
SELECT batch_id, pipeline_id, status, execution_start_time,
       CAST(trunc((epoch_us(execution_end_time) - epoch_us(execution_start_time)) / 1e6) AS BIGINT)
         AS duration_seconds
FROM batch_runs WHERE execution_start_time >= {_T} - INTERVAL 168 HOUR AND execution_start_time <= {_T}
ORDER BY execution_start_time DESC, batch_id
"""

TASK_SLA = f"""
WITH r AS (SELECT * FROM batch_runs WHERE execution_start_time <= {_T}),
a AS (SELECT pipeline_id, arg_max(status, (execution_start_time, batch_id)) AS latest_status,
             max(execution_end_time) FILTER (WHERE status = 'COMPLETED' AND execution_end_time <= {_T}) AS last_success
      FROM r GROUP BY 1)
SELECT pipeline_id, latest_status, last_success,
       CAST(trunc((epoch_us({_T}) - epoch_us(last_success)) / 6e7) AS BIGINT) AS minutes_since_success,
       CASE WHEN last_success IS NULL OR trunc((epoch_us({_T}) - epoch_us(last_success)) / 6e7) > 60
            THEN 'SLA BREACH' ELSE 'OK' END
         AS sla_status
FROM a
"""

_WATERMARKS = f"""
marks AS (
  SELECT pipeline_id, max(high_watermark) AS high_watermark FROM batch_runs
  WHERE status IN ('COMPLETED', 'REPLAYED') AND execution_start_time <= {_T}
  GROUP BY 1 HAVING max(high_watermark) IS NOT NULL),
fresh AS (
  SELECT pipeline_id, high_watermark,
         date_diff('minute', date_trunc('minute', high_watermark), date_trunc('minute', {_T})) AS age_minutes
  FROM marks),
wf AS (
  SELECT *, CASE WHEN age_minutes > 60 THEN 'BREACH' WHEN age_minutes > 30 THEN 'WARNING' ELSE 'HEALTHY' END
              AS status FROM fresh)
"""

WATERMARK_FRESHNESS = "WITH " + _WATERMARKS + "SELECT * FROM wf"

SLA_ALERTS = "WITH " + _WATERMARKS + f"""
SELECT pipeline_id, 'SLA_BREACH' AS alert_type, 'CRITICAL' AS severity, {_T} AS created_at
FROM wf WHERE status = 'BREACH' AND pipeline_id NOT IN (
  SELECT pipeline_id FROM alerts WHERE alert_type = 'SLA_BREACH' AND NOT is_resolved AND pipeline_id IS NOT NULL)
"""

GHOST_ALERTS = LATE_ARRIVING_CUSTOMERS.rsplit("SELECT surrogate_key, customer_id", 1)[0] + """
, g AS (SELECT count(*) FILTER (WHERE is_current AND source_system = 'INFERRED_GHOST') AS ghosts FROM hist)
SELECT 'dim_customer' AS pipeline_id, 'GHOST_THRESHOLD' AS alert_type, 'HIGH' AS severity, ghosts FROM g
WHERE ghosts > 500 AND NOT EXISTS (SELECT 1 FROM alerts WHERE pipeline_id = 'dim_customer'
                                   AND alert_type = 'GHOST_THRESHOLD' AND NOT is_resolved)
"""

PENDING_ALERTS = """
SELECT alert_id, severity, pipeline_id, created_at,
       (SELECT count(*) FROM alerts WHERE NOT is_resolved) AS unresolved_total
FROM alerts WHERE NOT is_resolved AND NOT coalesce(is_dispatched, false)
ORDER BY created_at, alert_id LIMIT 20
"""

DAILY_BATCH_ROLLUP = """
SELECT DATE '2025-12-30' AS day, pipeline_id, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       CAST(sum(coalesce(rows_extracted, 0)) AS BIGINT) AS rows_extracted,
       CAST(sum(coalesce(rows_inserted, 0)) AS BIGINT) AS rows_inserted,
       CAST(sum(coalesce(rows_updated, 0)) AS BIGINT) AS rows_updated,
       avg(trunc((epoch_us(execution_end_time) - epoch_us(execution_start_time)) / 1e6)) AS mean_seconds
FROM batch_runs WHERE CAST(execution_start_time AS DATE) = DATE '2025-12-30' GROUP BY pipeline_id
"""

FAILED_BATCHES = f"""
SELECT batch_id, pipeline_id, execution_start_time, low_watermark, high_watermark,
       CASE WHEN status = 'FAILED' THEN 'FAILED' ELSE 'STUCK' END AS reason
FROM batch_runs WHERE execution_start_time <= {_T}
  AND (status = 'FAILED' OR (status = 'STARTED' AND execution_start_time < {_T} - INTERVAL 1 HOUR))
"""

HOURLY_VOLUME = f"""
SELECT date_trunc('hour', execution_end_time) AS hour, CAST(sum(coalesce(rows_inserted, 0)) AS BIGINT) AS rows_inserted,
       count(*) AS batches
FROM batch_runs WHERE status = 'COMPLETED' AND execution_end_time <= {_T}
GROUP BY 1 ORDER BY hour DESC LIMIT 24
"""

CONSUMER_BACKLOG = f"""
WITH m AS (
  SELECT pipeline_id, max(high_watermark) AS wm FROM batch_runs
  WHERE status IN ('COMPLETED', 'REPLAYED') AND execution_start_time <= {_T} AND starts_with(pipeline_id, 'orders_cdc')
  GROUP BY 1 HAVING max(high_watermark) IS NOT NULL)
SELECT m.pipeline_id, count(p.ingestion_timestamp) > 0 AS has_unread, count(p.ingestion_timestamp) AS unread_rows,
       (epoch_us(min(p.ingestion_timestamp) + INTERVAL 14 DAY) - epoch_us({_T})) / 3.6e9 AS hours_to_expiry
FROM m LEFT JOIN order_payloads p ON p.ingestion_timestamp > m.wm AND p.ingestion_timestamp <= {_T}
GROUP BY m.pipeline_id
"""

RUN_METRICS = """
SELECT batch_id, pipeline_id, rows_extracted AS rows_read,
       coalesce(rows_inserted, 0) + coalesce(rows_updated, 0) AS rows_written,
       rows_extracted - (coalesce(rows_inserted, 0) + coalesce(rows_updated, 0)) AS rows_rejected,
       CAST((coalesce(rows_inserted, 0) + coalesce(rows_updated, 0)) AS DOUBLE) / greatest(1, rows_extracted) * 100
         AS success_rate
FROM batch_runs
"""

SLO_ATTAINMENT = """
WITH r AS (
  SELECT 100.0 * count(*) FILTER (WHERE status IN ('COMPLETED', 'REPLAYED'))
               / count(*) FILTER (WHERE status IN ('COMPLETED', 'REPLAYED', 'FAILED')) AS success_rate,
         count(*) FILTER (WHERE epoch_us(execution_end_time) - epoch_us(execution_start_time) > 3600000000)
           AS long_runs
  FROM batch_runs),
q AS (SELECT quantile_disc(total_elapsed_time, 0.95) AS p95 FROM query_log WHERE execution_status = 'SUCCESS'),
l AS (SELECT avg(CASE WHEN epoch_us(last_load_time) - epoch_us(file_last_modified) <= 300000000 THEN 1.0 ELSE 0.0 END)
               AS share FROM file_loads WHERE last_load_time IS NOT NULL)
SELECT success_rate, success_rate > 99 AS success_ok, p95 AS p95_query_ms, p95 < 10000 AS query_ok,
       share AS on_time_load_share, long_runs FROM r, q, l
"""

BATCH_COST_RANKING = """
SELECT pipeline_id, CAST(sum(credits_used * 3.00) AS DECIMAL(38,4)) AS cost, sum(rows_extracted) AS records,
       CASE WHEN sum(rows_extracted) <> 0
            THEN CAST(sum(credits_used * 3.00) AS DOUBLE) / (sum(rows_extracted) / 1000.0) END AS cost_per_1000
FROM batch_runs GROUP BY 1 ORDER BY cost DESC, pipeline_id LIMIT 5
"""

_DAILY = """
daily AS (
  SELECT 'order_payloads' AS table_name, CAST(ingestion_timestamp AS DATE) AS day, count(*) AS rows
  FROM order_payloads GROUP BY 2
  UNION ALL SELECT 'customer_feed', CAST(ingestion_timestamp AS DATE), count(*) FROM customer_feed GROUP BY 2
  UNION ALL SELECT 'charges', CAST(created_at AS DATE), count(*) FROM charges GROUP BY 2
  UNION ALL SELECT 'stock_moves', CAST(received_at AS DATE), count(*) FROM stock_moves GROUP BY 2),
va AS (
  SELECT table_name, day, rows,
         avg(rows) OVER (PARTITION BY table_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_mean
  FROM daily),
vol AS (
  SELECT table_name, day, rows, prior_mean,
         coalesce(prior_mean IS NOT NULL AND rows < 0.5 * prior_mean, false) AS is_anomaly FROM va)
"""

VOLUME_ANOMALY = "WITH " + _DAILY + "SELECT * FROM vol"

_FRESH = f"""
last AS (
  SELECT 'order_payloads' AS table_name, max(ingestion_timestamp) AS last_altered FROM order_payloads
    WHERE ingestion_timestamp <= {_T}
  UNION ALL SELECT 'customer_feed', max(ingestion_timestamp) FROM customer_feed WHERE ingestion_timestamp <= {_T}
  UNION ALL SELECT 'stock_levels', max(ingestion_timestamp) FROM stock_levels WHERE ingestion_timestamp <= {_T}
  UNION ALL SELECT 'stock_moves', max(received_at) FROM stock_moves WHERE received_at <= {_T}
  UNION ALL SELECT 'charges', max(created_at) FROM charges WHERE created_at <= {_T}),
tf AS (
  SELECT table_name, last_altered,
         date_diff('hour', date_trunc('hour', last_altered), date_trunc('hour', {_T})) AS hours_since FROM last),
fr AS (
  SELECT *, CASE WHEN hours_since > 24 THEN 'STALE' WHEN hours_since > 12 THEN 'WARNING' ELSE 'FRESH' END AS status
  FROM tf)
"""

TABLE_FRESHNESS = "WITH " + _FRESH + "SELECT * FROM fr"

SOURCE_FRESHNESS = f"""
WITH s AS (
  SELECT 'order_payloads' AS source_name, max(ingestion_timestamp) AS newest, 2 AS w, 4 AS e FROM order_payloads
    WHERE ingestion_timestamp <= {_T}
  UNION ALL SELECT 'charges', max(created_at), 1, 2 FROM charges WHERE created_at <= {_T}
  UNION ALL SELECT 'stock_levels', max(ingestion_timestamp), 12, 24 FROM stock_levels WHERE ingestion_timestamp <= {_T})
SELECT source_name, newest, (epoch_us({_T}) - epoch_us(newest)) / 3.6e9 AS age_hours,
       CASE WHEN (epoch_us({_T}) - epoch_us(newest)) / 3.6e9 > e THEN 'error'
            WHEN (epoch_us({_T}) - epoch_us(newest)) / 3.6e9 > w THEN 'warn' ELSE 'pass' END AS status
FROM s
"""

ISSUE_SUMMARY = "WITH " + _DAILY + "," + _FRESH + """
SELECT DATE '2025-12-31' AS day, (SELECT count(*) FROM fr WHERE status = 'STALE') AS stale_tables,
       (SELECT count(*) FROM vol WHERE day = DATE '2025-12-31' AND is_anomaly) AS volume_anomalies
"""

MASK_CUSTOMER_PII = """
SELECT customer_id, updated_at, sha256(email) AS email,
       CASE WHEN phone IS NOT NULL THEN '***-***-' || right(phone, 4) END AS phone,
       CASE WHEN card_number IS NOT NULL THEN 'XXXX-XXXX-XXXX-' || right(card_number, 4) END AS card_number
FROM customer_feed
"""

FILTER_CUSTOMERS_BY_ENTITLEMENT = """
SELECT customer_id, region, updated_at, ingestion_timestamp FROM customer_feed WHERE region = 'EU'
"""

PUBLISH_CUSTOMER_COLUMNS = """
SELECT customer_id, first_name, last_name, age, region, country_code, accepts_marketing, is_deleted, created_at,
       updated_at, ingestion_timestamp, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS published_at,
       'run-20260101' AS run_id, 'UNKNOWN_COMMIT' AS revision
FROM customer_feed
"""
