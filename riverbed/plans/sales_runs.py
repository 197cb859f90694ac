"""The sales fact kept up by runs that read what is new.

A run reads the orders loaded since the newest load in the fact, less a day, and
appends their rows. It also looks at the profiles loaded since then: fact
rows that wait for one of those customers are appended again with the customer's
key. Rows that wait lie in a folder of their own, so neither step reads the rest
of the fact. Readers take the latest row of each order, whole, so an order that
changed hands leaves nothing behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.keys import md5_text, unknown_member_key
from riverbed.functions.timing import ts_lit
from riverbed.operators.merges import lookback_filter
from riverbed.plans import marts
from riverbed.plans.orders import order_documents, stage_orders_from
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from riverbed.sources.tables import read_table

FACT_COLUMNS = ["sales_sk", "date_sk", "customer_sk", "degenerate_order_id", "net_revenue", "tax_amount"]
STORED = ("sales_sk string, date_sk int, customer_sk string, degenerate_order_id string, net_revenue decimal(11,2), tax_amount decimal(10,2), "
          "source_inserted_at timestamp, customer_id string, waits boolean")


def stored_sales(spark: SparkSession, path: str) -> DataFrame:
    """All rows that runs have appended; ``waits`` marks those whose customer has no profile yet."""
    return lasting_table(spark, path, STORED, partition_by=["waits"])


def add_new_sales(payloads: DataFrame, feed: DataFrame, path: str, before: dt.datetime | None = None, lookback_hours: int = 24) -> None:
    """One run: append the fact rows of newly loaded orders and of orders whose customer has become known.

    With ``before``, it sees neither orders nor profiles loaded from then on.
    The first run takes everything; days without a run are caught up by the next.
    """
    stored = stored_sales(payloads.sparkSession, path)
    if before is not None:
        payloads, feed = (t.filter(F.col("ingestion_timestamp") < ts_lit(before)) for t in (payloads, feed))
    new_since = lambda t: lookback_filter(t, stored, "ingestion_timestamp", lookback_hours, target_ts="source_inserted_at")
    orders = marts.fact_sales_from(stage_orders_from(order_documents(new_since(payloads))), feed, keep_source=True)
    customers = new_since(feed).select(F.col("customer_id").cast("string").alias("customer_id")).distinct()
    known = stored.filter("waits").drop("waits").join(customers, "customer_id", "left_semi").withColumn("customer_sk", md5_text("customer_id"))
    rows = orders.unionByName(known).withColumn("waits", F.col("customer_sk") == unknown_member_key())
    rows.write.mode("append").partitionBy("waits").parquet(path)


def sales(stored: DataFrame) -> DataFrame:
    """The fact: each order's row of the latest load, with its customer if that is known by now."""
    latest = F.max(F.struct("source_inserted_at", ~F.col("waits"), *FACT_COLUMNS)).alias("latest")
    return stored.groupBy("degenerate_order_id").agg(latest).select("latest.*").select(*FACT_COLUMNS)


def fact_sales_incremental(spark: SparkSession, data_dir: str, first_cut: dt.datetime = dt.datetime(2025, 10, 1), days: int = 1) -> DataFrame:
    """The sales fact after a first build, a run for each of the ``days`` after it, and one that catches up on the rest."""
    payloads, feed = read_table(spark, data_dir, "order_payloads"), read_table(spark, data_dir, "customer_feed")
    path = new_run_folder(spark, "fact_sales_runs")
    for day in range(days + 1):
        add_new_sales(payloads, feed, path, first_cut + dt.timedelta(days=day))
    add_new_sales(payloads, feed, path)
    return sales(stored_sales(spark, path))
