"""Reference SQL (DuckDB dialect) for the account usage reports, used by the tests."""

_T = "TIMESTAMPTZ '2025-12-31 12:00:00+00'"

FAILED_LOGINS = f"""
SELECT count(*) AS failed_logins, CASE WHEN count(*) > 20 THEN 'UNHEALTHY' ELSE 'HEALTHY' END AS status
FROM account_usage
WHERE record_type = 'LOGIN' AND upper(is_success) = 'NO' AND event_timestamp BETWEEN {_T} - INTERVAL 1 HOUR AND {_T}
"""

COMPUTE_UTILIZATION = f"""
WITH load AS (
  SELECT warehouse_name, start_time, sum(avg_running) AS running, sum(avg_queued_load) AS queued
  FROM warehouse_usage WHERE start_time BETWEEN {_T} - INTERVAL 7 DAY AND {_T} GROUP BY 1, 2)
SELECT warehouse_name, avg(running) AS mean_running, avg(queued) AS mean_queued,
       avg(queued) FILTER (WHERE start_time >= {_T} - INTERVAL 1 HOUR) AS last_hour_queued,
       coalesce(avg(queued) FILTER (WHERE start_time >= {_T} - INTERVAL 1 HOUR) > 5, false) AS is_saturated
FROM load GROUP BY 1
"""

STORAGE_BREAKDOWN = """
SELECT table_catalog AS database_name, round(sum(active_bytes) / 1024.0 ** 4, 4) AS active_tb,
       round(sum(time_travel_bytes) / 1024.0 ** 4, 4) AS history_tb,
       round(sum(failsafe_bytes) / 1024.0 ** 4, 4) AS failsafe_tb,
       round((coalesce(sum(active_bytes), 0) + coalesce(sum(time_travel_bytes), 0) + coalesce(sum(failsafe_bytes), 0))
             / 1024.0 ** 4, 4) AS total_tb
FROM account_usage WHERE record_type = 'STORAGE' GROUP BY 1
"""

BUDGET_USAGE = """
SELECT record_id AS name, credit_quota, used_credits,
       CAST(used_credits AS DOUBLE) * 100 / nullif(CAST(credit_quota AS DOUBLE), 0) AS percent_used,
       CASE WHEN used_credits * 100 > credit_quota * 90 AND credit_quota <> 0 THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM account_usage WHERE record_type = 'BUDGET'
"""

DAILY_CREDITS = f"""
SELECT warehouse_name, CAST(start_time AS DATE) AS day,
       CAST(coalesce(sum(credits_used_compute), 0) AS DOUBLE) AS compute_credits,
       CAST(coalesce(sum(credits_used_cloud_services), 0) AS DOUBLE) AS service_credits,
       CAST(coalesce(sum(credits_used_compute), 0) + coalesce(sum(credits_used_cloud_services), 0) AS DOUBLE) AS total_credits,
       NULL::BOOLEAN AS over_limit
FROM warehouse_usage WHERE start_time BETWEEN {_T} - INTERVAL 30 DAY AND {_T} GROUP BY 1, 2
"""

#: Every interval compared with every query of its warehouse.
CREDITS_BY_USER = """
WITH i AS (
  SELECT warehouse_name, epoch_us(start_time) AS a, sum(credits_used_compute + credits_used_cloud_services) AS credits
  FROM warehouse_usage GROUP BY ALL),
q AS (SELECT warehouse_name, user_name, epoch_us(start_time) AS a, epoch_us(start_time) + total_elapsed_time * 1000 AS b FROM query_log),
met AS (
  SELECT i.warehouse_name, i.a, i.credits, q.user_name, least(i.a + 300000000, q.b) - greatest(i.a, q.a) AS spent
  FROM i JOIN q ON i.warehouse_name = q.warehouse_name AND q.a < i.a + 300000000 AND q.b > i.a AND q.b > q.a),
shares AS (
  SELECT warehouse_name, user_name, CAST(credits AS DOUBLE) * spent / sum(spent) OVER (PARTITION BY warehouse_name, a) AS credits FROM met
  UNION ALL
  SELECT warehouse_name, NULL, credits FROM i WHERE (warehouse_name, a) NOT IN (SELECT (warehouse_name, a) FROM met))
SELECT warehouse_name, user_name, CAST(sum(credits) AS DOUBLE) AS credits FROM shares GROUP BY 1, 2
"""
