"""Curated orders in a table that lasts between load batches, with a ledger, failures and replays.

A batch is one UTC day of loads. It appends the winning record of each order
that it holds, with the place where that record was loaded. The current table
is the best record of each order over all batches: the latest update, ties going
to the earliest load. So a batch that fails and is replayed weeks later leaves the
same table as one that never failed, and running a batch twice changes nothing.

How many orders a batch inserted or updated is read from the same rows, in the
order of commits, so that the ledger can't disagree with the table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit
from riverbed.operators.merges import latest_per_key
from riverbed.plans.order_cdc import check_recoverable, log_recovery, merge_records, quarantined_records, stored_documents
from riverbed.plans.order_records import RECORDS, best_records, current_orders
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from riverbed.sources.sinks import write_table
from riverbed.sources.tables import read_table
from riverbed.streaming.jobs import stream_order_merge

ORDERS = f"{RECORDS}, batch_day date, commit int"
LEDGER = "batch_day date, commit int, status string, error string, rows_extracted bigint, logged_at timestamp"
REPLAYS = "batch_day date, commit int, action string, logged_at timestamp"


@dataclass(frozen=True)
class OrderStore:
    """The curated orders, their ledger, the log of replays and the quarantine, as folders under ``root``."""

    spark: SparkSession
    root: str

    def read(self, name: str, schema: str) -> DataFrame:
        return lasting_table(self.spark, f"{self.root}/{name}", schema)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{name}")

    def orders(self) -> DataFrame:
        """The current table: the best record of each order."""
        return current_orders(self.read("orders", ORDERS))

    def batches(self) -> DataFrame:
        """The ledger: the latest entry of each batch, with the orders that its commit inserted and updated."""
        before = Window.partitionBy("order_id").orderBy("commit", "batch_day").rowsBetween(Window.unboundedPreceding, -1)
        row = F.struct("place", "said")
        changes = self.read("orders", ORDERS).select("batch_day", "commit", row.alias("now"), F.min(row).over(before).alias("best"))
        differs = (F.col("now") < F.col("best")) & ~F.col("now.said").eqNullSafe(F.col("best.said"))
        counts = changes.groupBy("batch_day", "commit").agg(F.count_if(F.col("best").isNull()).alias("inserted"), F.count_if(differs).alias("updated"))
        latest = latest_per_key(self.read("ledger", LEDGER), ["batch_day"], ["commit", "logged_at"])
        number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(f"rows_{name}")
        return latest.join(counts, ["batch_day", "commit"], "left").select("batch_day", "status", "rows_extracted", number("inserted"), number("updated"))


def commit_batches(store: OrderStore, records: DataFrame, batches: DataFrame, replay: bool = False) -> None:
    """Merge the records of ``batches`` into the store and log it.

    ``batches`` has ``batch_day``, ``rows_extracted`` and ``error``. One
    with an error fails before its commit: it leaves only a FAILED ledger row.
    Orders are written before the ledger, so a run that breaks off in between is
    repeated as if it had never started.
    """
    commit = (store.read("ledger", LEDGER).agg(F.max("commit")).first()[0] or 0) + 1
    number, now = F.lit(commit).alias("commit"), F.current_timestamp().alias("logged_at")
    good = batches.filter(F.col("error").isNull())
    best = best_records(records.join(good.select("batch_day"), "batch_day", "left_semi"), "batch_day")
    store.append("orders", best.withColumn("commit", F.lit(commit)))
    if replay:
        store.append("recovery_log", good.select("batch_day", number, F.lit("REPLAY_BATCH").alias("action"), now))
    status = F.when(F.col("error").isNotNull(), "FAILED").otherwise("REPLAYED" if replay else "COMPLETED").alias("status")
    store.append("ledger", batches.select("batch_day", number, status, "error", "rows_extracted", now))


def failed_batches(store: OrderStore) -> DataFrame:
    """Batches whose latest ledger row says FAILED, ready to be committed again."""
    latest = latest_per_key(store.read("ledger", LEDGER), ["batch_day"], ["commit", "logged_at"])
    return latest.filter("status = 'FAILED'").select("batch_day", "rows_extracted", F.lit(None).cast("string").alias("error"))


def drill(store: OrderStore, payloads: DataFrame, fail_every: int = 5) -> None:
    """Merge ``payloads`` batch by batch, let every ``fail_every``-th batch fail, and replay those.

    The documents are parsed and written once; those that cannot merge go to the quarantine.
    """
    docs = stored_documents(payloads).withColumn("batch_day", F.to_date("ingestion_timestamp"))
    store.append("quarantine", quarantined_records(docs))
    records = merge_records(docs)
    extracted = payloads.select(F.to_date("ingestion_timestamp").alias("batch_day")).distinct().join(
        records.groupBy("batch_day").agg(F.count("*").alias("n")), "batch_day", "left")
    in_order = F.row_number().over(Window.orderBy("batch_day"))  # one row for each day of the calendar
    batches = extracted.select("batch_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_extracted"),
                               F.when(in_order % fail_every == 0, "stopped before its commit").alias("error"))
    batches = store.spark.read.parquet(write_table(batches, "order_batches"))
    commit_batches(store, records, batches)
    commit_batches(store, records, store.spark.read.parquet(write_table(failed_batches(store), "batches_to_replay")), replay=True)


def recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after all order batches were merged, every fifth of them only when it was replayed."""
    store = OrderStore(spark, new_run_folder(spark, "order_store"))
    drill(store, read_table(spark, data_dir, "order_payloads"))
    return store.batches()


def reprocess_from_watermark(spark: SparkSession, data_dir: str, t: dt.datetime = dt.datetime(2025, 11, 1),
                             pipeline: str = "orders_cdc_s000") -> DataFrame:
    """Roll the order pipeline back to ``t``: a new stream reads every row loaded after it again, into the same table.

    Refuses an unregistered pipeline or one without a watermark, and logs the
    rollback. The old stream's checkpoint is left alone; the new one has its own,
    and later files go on from there. Reading records twice changes no order.
    """
    check_recoverable(read_table(spark, data_dir, "batch_runs"), pipeline)
    root = new_run_folder(spark, "orders_reprocessed")
    payloads = read_table(spark, data_dir, "order_payloads")
    best_records(merge_records(stored_documents(payloads))).write.parquet(f"{root}/orders")
    log_recovery(spark.range(1).select(F.lit("ROLLBACK_WATERMARK").alias("action"), F.lit(pipeline).alias("scope"), ts_lit(t).alias("reset_to")))
    landed = f"{data_dir}/order_payloads.*"  # a pattern, as a stream can't be given a single file
    stream_order_merge(spark, landed, payloads.schema, f"{root}/orders", f"{root}/quarantine", f"{root}/checkpoint",
                       loaded_after=t).awaitTermination()
    return current_orders(lasting_table(spark, f"{root}/orders", RECORDS))
