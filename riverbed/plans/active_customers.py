"""Distinct customers per store over any period, from one stored summary per store and day.

A summary is a HyperLogLog sketch of the customers who ordered: at most 8 KB,
however many they are. Sketches of several days or stores merge into that of all of
them, in which a customer counts once, so any period and any set of stores
is answered without reading the orders again. The estimate's standard error is about 1.2 %.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit
from riverbed.plans.orders import order_documents, stage_orders_from
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from riverbed.sources.sinks import overwrite_partitions
from riverbed.sources.tables import read_table

SUMMARIES = "store_id string, orders bigint, customers binary, day date"
#: Binary logarithm of the number of counters in a sketch.
SKETCH_SIZE = 13


def days_to_renew(docs: DataFrame, loaded_after: dt.datetime) -> DataFrame:
    """Every day on which an order loaded since then was or is placed, by any of its records."""
    changed = docs.filter(F.col("ingestion_timestamp") > ts_lit(loaded_after)).select("order_id").distinct()
    return docs.join(changed, "order_id", "left_semi").select(F.to_date("created_at").alias("day")).filter("day IS NOT NULL").distinct()


def store_summaries(staged_orders: DataFrame, path: str, days: DataFrame | None = None) -> None:
    """Write the summaries of all days, or only of ``days``; those of other days stay as they are.

    A summary can't forget a customer, so days with changed orders are summarised
    anew and replaced whole. A day that has lost all its orders keeps a row without any.
    """
    placed = staged_orders.select(F.to_date("created_at_utc").alias("day"), "store_id", "customer_id").filter("day IS NOT NULL AND customer_id IS NOT NULL")
    if days is not None:
        placed = days.join(placed, "day", "left")
    summaries = placed.groupBy("day", "store_id").agg(F.count("customer_id").alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))
    overwrite_partitions(summaries.select("store_id", "orders", "customers", "day"), path, ["day"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return lasting_table(spark, path, SUMMARIES, partition_by=["day"]).filter("orders > 0")


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date, stores: Sequence[str] | None = None) -> int:
    """Distinct customers from ``first`` to ``last``, both included, of some stores or of all orders."""
    asked = summaries.filter(F.col("day").between(first, last))
    if stores is not None:
        asked = asked.filter(F.col("store_id").isin(list(stores)))
    return asked.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def trailing_customers(summaries: DataFrame) -> DataFrame:
    """Per store and day: its customers over the last 1, 7 and 28 days, and those of all orders over 28 days."""
    days = summaries.withColumn("day_number", F.unix_date("day"))

    def over(window, length: int):
        return F.hll_sketch_estimate(F.hll_union_agg("customers").over(window.orderBy("day_number").rangeBetween(1 - length, 0)))

    store = Window.partitionBy("store_id")
    per_store = days.select("store_id", "day", F.hll_sketch_estimate("customers").alias("customers_1d"),
                            over(store, 7).alias("customers_7d"), over(store, 28).alias("customers_28d"))
    whole_days = days.groupBy("day", "day_number").agg(F.hll_union_agg("customers").alias("customers"))
    everywhere = whole_days.select("day", over(Window.partitionBy(F.lit(0)), 28).alias("all_stores_28d"))  # one row for each day of the calendar
    return per_store.join(everywhere, "day").select("store_id", "day", "customers_1d", "customers_7d", "customers_28d", "all_stores_28d")


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all orders by store and day, then count each store's recent customers from the summaries alone."""
    path = new_run_folder(spark, "customer_summaries")
    store_summaries(stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads"))), path)
    return trailing_customers(read_summaries(spark, path))
