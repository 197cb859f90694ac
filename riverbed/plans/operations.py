"""Operational reporting over the platform's own logs: loads, batches, alerts, queries, cost.

Every report takes ``as_of`` instead of reading the clock, so reruns agree.
Reports are filters and aggregates over log tables; the ones that rank
(top-k) keep a unique tie-breaker so the cut is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import boundary_diff, seconds_between, ts_lit, whole_seconds_between
from riverbed.operators import quality as q
from riverbed.operators.governance import filter_by_entitlement, mask_table, publish_columns
from riverbed.operators.merges import latest_per_key
from riverbed.operators.percentiles import exact_percentile
from riverbed.plans.customers import late_arriving_customers
from riverbed.plans.order_cdc import records_in_batches
from riverbed.session import new_run_folder
from riverbed.sources.lasting import append_missing
from riverbed.sources.sinks import publish
from riverbed.sources.tables import read_table

AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)


def _within(column: str, as_of: dt.datetime, span: str):
    return q.as_of_filter(column, as_of, span)


# --------------------------------------------------------------------------- query log

def sensitive_access(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     marker: str = "PII_DATA") -> DataFrame:
    """Queries of the last 30 days that touched an object whose name contains the marker."""
    log = read_table(spark, data_dir, "query_log")
    hit = F.coalesce(F.array_join("base_objects_accessed", ",").contains(marker), F.lit(False))
    return (log.filter(_within("start_time", as_of, "30 DAYS") & hit)
               .select("query_id", "user_name", "role_name", "start_time"))


def empty_query_probes(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       limit: int = 50) -> DataFrame:
    """User, role, database and schema groups with over ``limit`` successful zero-row queries in 7 days."""
    log = read_table(spark, data_dir, "query_log")
    probes = log.filter(_within("start_time", as_of, "7 DAYS")
                        & (F.col("execution_status") == "SUCCESS") & (F.col("rows_produced") == 0))
    return (probes.groupBy("user_name", "role_name", "database_name", "schema_name")
                  .agg(F.count(F.lit(1)).alias("empty_queries"))
                  .filter(F.col("empty_queries") > limit)
                  .orderBy(F.col("empty_queries").desc()))


def slowest_queries(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    n: int = 20) -> DataFrame:
    """The ``n`` longest queries over 60 s in 30 days, with the share of partitions scanned."""
    log = read_table(spark, data_dir, "query_log")
    slow = log.filter(_within("start_time", as_of, "30 DAYS") & (F.col("total_elapsed_time") > 60000))
    top = slow.orderBy(F.col("total_elapsed_time").desc(), F.col("query_id")).limit(n)
    pct = F.when(F.col("partitions_total") != 0, F.round(
        F.col("partitions_scanned").cast("decimal(38,6)") * 100 / F.col("partitions_total"), 1))
    return top.select(
        "query_id", "user_name", "warehouse_name",
        F.round(F.col("total_elapsed_time").cast("decimal(38,3)") / 1000, 2).cast("decimal(20,2)")
         .alias("elapsed_seconds"),
        pct.cast("decimal(8,1)").alias("partition_scan_pct"))


def team_cost(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
              price: str = "3.00") -> DataFrame:
    """Cloud-service credits and cost per team over the trailing calendar month."""
    log = read_table(spark, data_dir, "query_log")
    end = ts_lit(as_of)
    recent = log.filter((F.col("start_time") >= F.timestamp_add("MONTH", F.lit(-1), end))
                        & (F.col("start_time") <= end))
    team = F.coalesce(F.get(F.split("warehouse_name", "_"), 1), F.lit(""))
    agg = recent.groupBy(team.alias("team")).agg(F.sum("credits_used_cloud_services").alias("c"))
    return (agg.select("team", F.round("c", 2).cast("decimal(20,2)").alias("credits"),
                       F.round(F.col("c") * F.lit(price).cast("decimal(10,2)"), 2)
                        .cast("decimal(20,2)").alias("cost"))
               .orderBy(F.col("credits").desc(), "team"))


def query_latency_p95_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th-percentile query time per warehouse and day (a mergeable sketch per group)."""
    log = read_table(spark, data_dir, "query_log").filter(F.col("execution_status") == "SUCCESS")
    return (log.groupBy("warehouse_name", F.to_date("start_time").alias("day"))
               .agg(F.percentile_approx("total_elapsed_time", 0.95, accuracy).cast("bigint").alias("p95_ms"),
                    F.count(F.lit(1)).alias("queries")))


# --------------------------------------------------------------------------- file loads

def load_latency(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Seconds from file modification to load for each load of the last seven days."""
    loads = read_table(spark, data_dir, "file_loads")
    return (loads.filter(_within("last_load_time", as_of, "7 DAYS"))
                 .select("pipe_name", "file_name", "status", "last_load_time",
                         boundary_diff("second", "file_last_modified", "last_load_time")
                         .alias("latency_seconds")))


def load_throughput(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per loader over the last day: files, rows and mean seconds since load."""
    loads = read_table(spark, data_dir, "file_loads").filter(_within("last_load_time", as_of, "24 HOURS"))
    return loads.groupBy("pipe_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("rows_loaded"),
        F.avg(seconds_between("last_load_time", ts_lit(as_of))).alias("mean_seconds_since_load"))


def load_health(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                limit: int = 100) -> DataFrame:
    """Files in progress in the last hour (unhealthy above ``limit``) and failed loads in a day."""
    loads = read_table(spark, data_dir, "file_loads")
    agg = loads.agg(
        F.count_if((F.col("status") == "LOAD_IN_PROGRESS")
                   & _within("file_last_modified", as_of, "1 HOUR")).alias("in_progress"),
        F.count_if((F.col("status") == "LOAD_FAILED")
                   & _within("last_load_time", as_of, "24 HOURS")).alias("failed_last_day"))
    return agg.withColumn("status", F.when(F.col("in_progress") > limit, "UNHEALTHY").otherwise("HEALTHY"))


# --------------------------------------------------------------------------- batch ledger

def task_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 168,
                 state: str | None = None) -> DataFrame:
    """Batch runs of the last ``hours`` with durations, newest first; optionally one status."""
    runs = read_table(spark, data_dir, "batch_runs").filter(
        _within("execution_start_time", as_of, f"{hours} HOURS"))
    if state:
        runs = runs.filter(F.col("status") == state)
    return (runs.select("batch_id", "pipeline_id", "status", "execution_start_time",
                        whole_seconds_between("execution_start_time", "execution_end_time")
                        .alias("duration_seconds"))
                .orderBy(F.col("execution_start_time").desc(), "batch_id"))


def task_sla(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
             limit_minutes: int = 60) -> DataFrame:
    """Per pipeline: latest run state; SLA BREACH when the last success is too old or never happened."""
    end = ts_lit(as_of)
    runs = read_table(spark, data_dir, "batch_runs").filter(F.col("execution_start_time") <= end)
    agg = runs.groupBy("pipeline_id").agg(
        F.max_by("status", F.struct("execution_start_time", "batch_id")).alias("latest_status"),
        F.max(F.when((F.col("status") == "COMPLETED") & (F.col("execution_end_time") <= end),
                     F.col("execution_end_time"))).alias("last_success"))
    minutes = F.timestamp_diff("MINUTE", F.col("last_success"), end)
    return agg.select("pipeline_id", "latest_status", "last_success",
                      minutes.alias("minutes_since_success"),
                      F.when(F.col("last_success").isNull() | (minutes > limit_minutes), "SLA BREACH")
                       .otherwise("OK").alias("sla_status"))


def pipeline_watermarks(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Greatest committed high watermark per pipeline (COMPLETED or REPLAYED runs)."""
    return (runs.filter(F.col("status").isin("COMPLETED", "REPLAYED")
                        & (F.col("execution_start_time") <= ts_lit(as_of)))
                .groupBy("pipeline_id").agg(F.max("high_watermark").alias("high_watermark"))
                .filter(F.col("high_watermark").isNotNull()))


def watermark_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Watermark age per pipeline in minutes: BREACH above 60, WARNING above 30, else HEALTHY."""
    runs = read_table(spark, data_dir, "batch_runs")
    register = runs.select("pipeline_id").distinct()
    marks = pipeline_watermarks(runs, as_of).join(register, "pipeline_id", "inner")
    age = boundary_diff("minute", "high_watermark", ts_lit(as_of))
    return marks.select("pipeline_id", "high_watermark", age.alias("age_minutes"),
                        F.when(age > 60, "BREACH").when(age > 30, "WARNING").otherwise("HEALTHY")
                         .alias("status"))


def _raise_alerts(spark: SparkSession, data_dir: str, found: DataFrame, raised: str | None) -> DataFrame:
    """Append an alert for each of ``found`` that has no unresolved one, and return the new alerts.

    ``raised`` is the folder of the alerts raised by earlier runs, which are unresolved still.
    """
    same = ["pipeline_id", "alert_type"]
    still_open = read_table(spark, data_dir, "alerts").filter(~F.col("is_resolved")).select(*same)
    return append_missing(found.join(still_open, same, "left_anti"), raised or new_run_folder(spark, "alerts"), same, "new_alerts")


def sla_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, raised: str | None = None) -> DataFrame:
    """One CRITICAL alert per breached pipeline unless an unresolved SLA alert for it exists; a second run with ``raised`` gives none."""
    breached = watermark_freshness(spark, data_dir, as_of).filter(F.col("status") == "BREACH")
    found = breached.select("pipeline_id", F.lit("SLA_BREACH").alias("alert_type"),
                            F.lit("CRITICAL").alias("severity"), ts_lit(as_of).alias("created_at"))
    return _raise_alerts(spark, data_dir, found, raised)


def ghost_alerts(spark: SparkSession, data_dir: str, limit: int = 500, raised: str | None = None) -> DataFrame:
    """One HIGH alert when the customer dimension holds more than ``limit`` current placeholders; a second run with ``raised`` gives none."""
    dim = late_arriving_customers(spark, data_dir)
    ghosts = dim.agg(F.count_if(F.col("is_current") & (F.col("source_system") == "INFERRED_GHOST"))
                     .alias("ghosts"))
    found = ghosts.filter(F.col("ghosts") > limit).select(
        F.lit("dim_customer").alias("pipeline_id"), F.lit("GHOST_THRESHOLD").alias("alert_type"),
        F.lit("HIGH").alias("severity"), "ghosts")
    return _raise_alerts(spark, data_dir, found, raised)


def pending_alerts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The oldest ``n`` unresolved, undispatched alerts with the total unresolved count."""
    alerts = read_table(spark, data_dir, "alerts")
    total = alerts.agg(F.count_if(~F.col("is_resolved"))).scalar()
    pending = (alerts.filter(~F.col("is_resolved") & ~F.coalesce("is_dispatched", F.lit(False)))
                     .orderBy("created_at", "alert_id").limit(n)
                     .select("alert_id", "severity", "pipeline_id", "created_at"))
    return pending.withColumn("unresolved_total", total)


def daily_batch_rollup(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, metrics: str | None = None) -> DataFrame:
    """Yesterday's runs per pipeline: runs, failures, row sums and mean duration.

    ``metrics`` is the folder of the daily metrics, which last between runs. A
    run appends its rows; of each day and pipeline the latest ones count, so
    a rerun adds nothing. Returns the metrics of all days.
    """
    day = (as_of.date() - dt.timedelta(days=1))
    runs = read_table(spark, data_dir, "batch_runs").filter(F.to_date("execution_start_time") == F.lit(day))
    secs = whole_seconds_between("execution_start_time", "execution_end_time")
    agg = runs.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failures"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
          for c in ("rows_extracted", "rows_inserted", "rows_updated")],
        F.avg(secs).cast("double").alias("mean_seconds"))
    rollup = agg.select(F.lit(day).alias("day"), "pipeline_id", "runs", "failures", "rows_extracted",
                        "rows_inserted", "rows_updated", "mean_seconds")
    metrics = metrics or new_run_folder(spark, "daily_batch_metrics")
    rollup.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(metrics)
    return latest_per_key(spark.read.parquet(metrics), ["day", "pipeline_id"], ["written_at"]).drop("written_at")


def failed_batches(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """FAILED batches, plus batches left STARTED for over an hour."""
    end = ts_lit(as_of)
    runs = read_table(spark, data_dir, "batch_runs").filter(F.col("execution_start_time") <= end)
    stuck = (F.col("status") == "STARTED") & (F.col("execution_start_time") < end - F.expr("INTERVAL 1 HOUR"))
    reason = F.when(F.col("status") == "FAILED", "FAILED").when(stuck, "STUCK")
    return (runs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select("batch_id", "pipeline_id", "execution_start_time", "low_watermark",
                        "high_watermark", "reason"))


def hourly_volume(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, n: int = 24) -> DataFrame:
    """Rows inserted by completed batches per end hour, for the latest ``n`` hours that have any."""
    runs = read_table(spark, data_dir, "batch_runs").filter(
        (F.col("status") == "COMPLETED") & (F.col("execution_end_time") <= ts_lit(as_of)))
    agg = runs.groupBy(F.date_trunc("hour", "execution_end_time").alias("hour")).agg(
        F.sum(F.coalesce("rows_inserted", F.lit(0))).cast("bigint").alias("rows_inserted"),
        F.count(F.lit(1)).alias("batches"))
    return agg.orderBy(F.col("hour").desc()).limit(n)


def consumer_backlog(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     retention_days: int = 14) -> DataFrame:
    """Per order consumer: unread raw rows and hours until the oldest passes retention."""
    runs = read_table(spark, data_dir, "batch_runs")
    marks = pipeline_watermarks(runs.filter(F.col("pipeline_id").startswith("orders_cdc")), as_of)
    end = ts_lit(as_of)
    rows = read_table(spark, data_dir, "order_payloads").filter(F.col("ingestion_timestamp") <= end)
    since = marks.select("pipeline_id", F.col("high_watermark").alias("low_watermark"), F.lit(None).cast("timestamp").alias("high_watermark"))
    unread = records_in_batches(rows, since).groupBy("pipeline_id").agg(F.sum("n").alias("n"), F.min("ingestion_timestamp").alias("oldest"))
    agg = since.join(unread, "pipeline_id", "left").withColumn("unread_rows", F.coalesce("n", F.lit(0)).cast("bigint"))
    expiry = F.timestamp_add("DAY", F.lit(retention_days), F.col("oldest"))
    return agg.select("pipeline_id", (F.col("unread_rows") > 0).alias("has_unread"), "unread_rows",
                      (seconds_between(end, expiry) / 3600.0).alias("hours_to_expiry"))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, written and rejected per run, and the success rate."""
    runs = read_table(spark, data_dir, "batch_runs")
    read = F.col("rows_extracted")
    written = F.coalesce("rows_inserted", F.lit(0)) + F.coalesce("rows_updated", F.lit(0))
    return runs.select("batch_id", "pipeline_id", read.alias("rows_read"), written.alias("rows_written"),
                       (read - written).alias("rows_rejected"),
                       (written / F.greatest(F.lit(1), read) * 100.0).cast("double").alias("success_rate"))


def slo_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch success rate, 95th-percentile query time, on-time loads and long runs, in one row."""
    runs = read_table(spark, data_dir, "batch_runs").agg(
        F.count_if(F.col("status").isin("COMPLETED", "REPLAYED")).alias("ok"),
        F.count_if(F.col("status").isin("COMPLETED", "REPLAYED", "FAILED")).alias("done"),
        F.count_if(seconds_between("execution_start_time", "execution_end_time") > 3600).alias("long_runs"))
    queries = read_table(spark, data_dir, "query_log").filter(F.col("execution_status") == "SUCCESS")
    p95 = F.lit(exact_percentile(queries, "total_elapsed_time", "0.95"))
    on_time = read_table(spark, data_dir, "file_loads").filter(F.col("last_load_time").isNotNull()).agg(
        F.avg((seconds_between("file_last_modified", "last_load_time") <= 300).cast("double"))).scalar()
    j = runs.select("*", p95.alias("p95"), on_time.alias("on_time_load_share"))
    rate = F.col("ok") * 100.0 / F.col("done")
    return j.select(rate.cast("double").alias("success_rate"), (rate > 99).alias("success_ok"),
                    F.col("p95").cast("bigint").alias("p95_query_ms"), (F.col("p95") < 10000).alias("query_ok"),
                    "on_time_load_share", F.col("long_runs").cast("bigint").alias("long_runs"))


def batch_cost_ranking(spark: SparkSession, data_dir: str, price: str = "3.00", n: int = 5) -> DataFrame:
    """Cost per pipeline and per thousand records; the ``n`` most expensive pipelines."""
    runs = read_table(spark, data_dir, "batch_runs")
    agg = runs.groupBy("pipeline_id").agg(
        F.sum(F.col("credits_used") * F.lit(price).cast("decimal(10,2)")).cast("decimal(38,4)").alias("cost"),
        F.sum("rows_extracted").alias("records"))
    per = F.when(F.col("records") != 0, F.col("cost").cast("double") / (F.col("records") / 1000.0))
    return (agg.select("pipeline_id", "cost", "records", per.alias("cost_per_1000"))
               .orderBy(F.col("cost").desc(), "pipeline_id").limit(n))


# --------------------------------------------------------------------------- raw table health

#: Load-time column of each raw table watched for volume and freshness.
RAW_LOAD_TIMES = {"order_payloads": "ingestion_timestamp", "customer_feed": "ingestion_timestamp",
                  "stock_levels": "ingestion_timestamp", "stock_moves": "received_at",
                  "charges": "created_at"}


def daily_volumes(spark: SparkSession, data_dir: str,
                  tables=("order_payloads", "customer_feed", "charges", "stock_moves")) -> DataFrame:
    out = None
    for t in tables:
        c = RAW_LOAD_TIMES[t]
        d = (read_table(spark, data_dir, t).groupBy(F.to_date(c).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "day", "rows"))
        out = d if out is None else out.unionByName(d)
    return out


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load volume per raw table, flagging days under half the mean of the previous seven."""
    return q.volume_anomaly(daily_volumes(spark, data_dir))


def table_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Hours since each raw table last changed: STALE above 24, WARNING above 12, else FRESH."""
    end = ts_lit(as_of)
    out = None
    for t, c in RAW_LOAD_TIMES.items():
        d = (read_table(spark, data_dir, t).filter(F.col(c) <= end)
             .agg(F.max(c).alias("last_altered")).select(F.lit(t).alias("table_name"), "last_altered"))
        out = d if out is None else out.unionByName(d)
    hours = boundary_diff("hour", "last_altered", end)
    return out.select("table_name", "last_altered", hours.alias("hours_since"),
                      q.freshness_status(hours).alias("status"))


#: Sources watched for load freshness, with their warn and error limits in hours.
SOURCE_LIMITS = [("order_payloads", "ingestion_timestamp", 2, 4), ("charges", "created_at", 1, 2),
                 ("stock_levels", "ingestion_timestamp", 12, 24)]


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Age of the newest load per source against its warn and error limits."""
    end = ts_lit(as_of)
    out = None
    for t, c, warn, err in SOURCE_LIMITS:
        d = (read_table(spark, data_dir, t).filter(F.col(c) <= end).agg(F.max(c).alias("newest"))
             .select(F.lit(t).alias("source_name"), "newest",
                     (seconds_between("newest", end) / 3600.0).alias("age_hours"),
                     F.lit(warn).alias("_w"), F.lit(err).alias("_e")))
        out = d if out is None else out.unionByName(d)
    return out.select("source_name", "newest", "age_hours",
                      F.when(F.col("age_hours") > F.col("_e"), "error")
                       .when(F.col("age_hours") > F.col("_w"), "warn").otherwise("pass").alias("status"))


def issue_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row for the day: stale tables and volume anomalies."""
    day = as_of.date()
    anomalies = volume_anomaly(spark, data_dir).agg(
        F.count_if((F.col("day") == F.lit(day)) & F.col("is_anomaly"))).scalar()
    stale = table_freshness(spark, data_dir, as_of).agg(
        F.count_if(F.col("status") == "STALE").alias("stale_tables"))
    return stale.select(F.lit(day).alias("day"), "stale_tables", anomalies.alias("volume_anomalies"))


# --------------------------------------------------------------------------- governance over customers

#: Masks applied to tagged customer columns.
CUSTOMER_TAGS = {"email": "email_hash", "phone": "phone", "card_number": "card"}
#: Region grants per analyst role; ALL grants every region.
REGION_GRANTS = [("ANALYST_EU", "EU"), ("ANALYST_EU", "EU"), ("ANALYST_NA", "NA"), ("ANALYST_GLOBAL", "ALL")]


def mask_customer_pii(spark: SparkSession, data_dir: str, role: str = "ANALYST_ROLE") -> DataFrame:
    """Customer contact columns masked for a non-exempt role, published for its queries to read instead of the source."""
    feed = read_table(spark, data_dir, "customer_feed").select(
        "customer_id", "updated_at", "email", "phone", "card_number")
    return publish(mask_table(feed, CUSTOMER_TAGS, role), "masked_customers")


def filter_customers_by_entitlement(spark: SparkSession, data_dir: str, role: str = "ANALYST_EU") -> DataFrame:
    """Customer rows in regions the role is granted."""
    feed = read_table(spark, data_dir, "customer_feed").select(
        "customer_id", "region", "updated_at", "ingestion_timestamp")
    grants = spark.createDataFrame(REGION_GRANTS, "role_name string, region_name string")
    return filter_by_entitlement(feed, "region", grants, role)


def publish_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows without contact columns, stamped with run id, revision and publish time."""
    feed = read_table(spark, data_dir, "customer_feed")
    return publish_columns(feed, ["EMAIL", "Phone", "card_number"], "run-20260101", None,
                           dt.datetime(2026, 1, 1))
