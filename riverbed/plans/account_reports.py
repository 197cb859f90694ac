"""Reports over the warehouse account's own usage export: logins, load, credits, storage and budgets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import quality as q
from riverbed.operators import usage
from riverbed.plans.operations import AS_OF
from riverbed.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "account_usage").filter(F.col("record_type") == kind)


def failed_logins(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Failed logins in the last hour; over 20 are unhealthy."""
    return usage.failed_logins(_records(spark, data_dir, "LOGIN"), as_of)


def compute_utilization(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Mean running and queued queries per warehouse over 7 days, and whether the last hour's queue saturates it.

    The clusters of a warehouse share its work, so their loads add up at each point of time.
    """
    load = read_table(spark, data_dir, "warehouse_usage").filter(q.as_of_filter("start_time", as_of, "7 DAYS"))
    whole = load.groupBy("warehouse_name", "start_time").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("avg_running", "avg_queued_load")])
    return usage.compute_utilization(whole, as_of)


def storage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, history and fail-safe storage per database in tebibytes."""
    return usage.storage_breakdown(_records(spark, data_dir, "STORAGE"))


def budget_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each credit budget used, with a warning above 90."""
    return usage.budget_usage(_records(spark, data_dir, "BUDGET").withColumnRenamed("record_id", "name"))


def daily_credits(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = 30,
                  daily_limit: float | None = None) -> DataFrame:
    """Metered compute, service and total credits per warehouse and day over the last ``days`` days.

    ``over_limit`` compares the total with an optional daily limit; without one it is NULL.
    """
    metered = read_table(spark, data_dir, "warehouse_usage").filter(q.as_of_filter("start_time", as_of, f"{days} DAYS"))
    credits = metered.groupBy("warehouse_name", F.to_date("start_time").alias("day")).agg(
        *[F.coalesce(F.sum(f"credits_used_{c}"), F.lit(0)).cast("double").alias(n)
          for c, n in (("compute", "compute_credits"), ("cloud_services", "service_credits"))])
    total = F.col("compute_credits") + F.col("service_credits")
    return credits.withColumn("total_credits", total).withColumn("over_limit", total > F.lit(daily_limit).cast("double"))


def credits_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who spent each warehouse's credits, by query time; credits of idle intervals stand apart."""
    return usage.credits_by_user(read_table(spark, data_dir, "warehouse_usage"), read_table(spark, data_dir, "query_log"))
