"""Platform usage reports over monitoring tables: logins, warehouse load, storage and budgets.

Each takes the monitoring table as a DataFrame (the warehouse's account
views, exported), so the same code runs on any export of the right shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit


def failed_logins(logins: DataFrame, as_of: dt.datetime, limit: int = 20) -> DataFrame:
    """Failed logins in the hour before ``as_of``; UNHEALTHY above ``limit``.

    ``logins`` has ``event_timestamp`` and ``is_success`` ('YES'/'NO').
    """
    end = ts_lit(as_of)
    recent = logins.filter((F.col("event_timestamp") >= end - F.expr("INTERVAL 1 HOUR"))
                           & (F.col("event_timestamp") <= end))
    agg = recent.agg(F.count_if(F.upper("is_success") == "NO").alias("failed_logins"))
    return agg.withColumn("status", F.when(F.col("failed_logins") > limit, "UNHEALTHY").otherwise("HEALTHY"))


def compute_utilization(load: DataFrame, as_of: dt.datetime, days: int = 7, queue_limit: float = 5.0) -> DataFrame:
    """Mean running and queued load per warehouse over ``days``; saturated when the last hour queues.

    ``load`` has ``warehouse_name, start_time, avg_running, avg_queued_load``.
    """
    end = ts_lit(as_of)
    window = load.filter((F.col("start_time") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("start_time") <= end))
    last_hour = F.col("start_time") >= end - F.expr("INTERVAL 1 HOUR")
    agg = window.groupBy("warehouse_name").agg(
        F.avg("avg_running").alias("mean_running"), F.avg("avg_queued_load").alias("mean_queued"),
        F.avg(F.when(last_hour, F.col("avg_queued_load"))).alias("last_hour_queued"))
    return agg.withColumn("is_saturated", F.coalesce(F.col("last_hour_queued") > queue_limit, F.lit(False)))


def storage_breakdown(storage: DataFrame) -> DataFrame:
    """Active, history, fail-safe and total storage per database in tebibytes, to four places.

    ``storage`` has ``table_catalog, active_bytes, time_travel_bytes, failsafe_bytes``.
    """
    tib = F.lit(float(1024 ** 4))
    agg = storage.groupBy(F.col("table_catalog").alias("database_name")).agg(
        F.sum("active_bytes").alias("a"), F.sum("time_travel_bytes").alias("h"), F.sum("failsafe_bytes").alias("f"))
    return agg.select("database_name", *[F.round(F.col(c) / tib, 4).alias(n) for c, n in
                                         (("a", "active_tb"), ("h", "history_tb"), ("f", "failsafe_tb"))],
                      F.round((F.coalesce("a", F.lit(0)) + F.coalesce("h", F.lit(0)) + F.coalesce("f", F.lit(0)))
                              / tib, 4).alias("total_tb"))


def budget_usage(monitors: DataFrame, warn_above: float = 90.0) -> DataFrame:
    """Percent of each credit budget used; a zero quota gives NULL and counts as healthy.

    ``monitors`` has ``name, credit_quota, used_credits``.
    """
    pct = F.try_divide(F.col("used_credits") * 100, F.col("credit_quota")).cast("double")
    return monitors.select("name", "credit_quota", "used_credits", pct.alias("percent_used"),
                           F.when(pct > warn_above, "WARNING").otherwise("HEALTHY").alias("status"))


#: Length of a metering interval, in microseconds.
INTERVAL = 300_000_000


def credits_by_user(metered: DataFrame, queries: DataFrame) -> DataFrame:
    """Metered credits split among the users whose queries ran at the time; idle credits have no user.

    ``metered`` has ``warehouse_name, start_time`` and the two credit columns, one row per
    cluster; ``queries`` has ``warehouse_name, user_name, start_time`` and
    ``total_elapsed_time`` in milliseconds. An interval's credits go by the time
    that each query spends in it. Intervals and queries are cut at the same clock
    marks and meet by warehouse and mark, so no query is compared with all intervals
    and a busy warehouse is spread over many tasks.
    """
    def cut(df: DataFrame) -> DataFrame:
        marks = F.explode(F.expr(f"sequence(begins div {INTERVAL}, (ends - 1) div {INTERVAL})")).alias("mark")
        pieces = df.filter("ends > begins").select("*", marks)
        return pieces.withColumns({"from": F.greatest("begins", F.col("mark") * INTERVAL), "to": F.least("ends", (F.col("mark") + 1) * INTERVAL)})

    begins = F.unix_micros("start_time").alias("begins")
    intervals = metered.groupBy("warehouse_name", begins).agg(
        F.sum(F.col("credits_used_compute") + F.col("credits_used_cloud_services")).cast("double").alias("credits"))
    running = queries.select("warehouse_name", "user_name", begins, (begins + F.col("total_elapsed_time") * 1000).alias("ends"))
    i, q = cut(intervals.withColumn("ends", F.col("begins") + INTERVAL)).alias("i"), cut(running).alias("q")
    shared = F.least("i.to", "q.to") - F.greatest("i.from", "q.from")
    met = i.join(q, ["warehouse_name", "mark"]).select("warehouse_name", "i.begins", "credits", "user_name", shared.alias("time")).filter("time > 0")
    times = met.groupBy("warehouse_name", "begins", "credits", "user_name").agg(F.sum("time").alias("time"))
    whole = F.sum("time").over(Window.partitionBy("warehouse_name", "begins"))
    shares = times.select("warehouse_name", "user_name", (F.col("credits") * F.col("time") / whole).alias("credits"))
    idle = intervals.join(times, ["warehouse_name", "begins"], "left_anti").select("warehouse_name", F.lit(None).cast("string").alias("user_name"), "credits")
    return shares.unionByName(idle).groupBy("warehouse_name", "user_name").agg(F.sum("credits").alias("credits"))
