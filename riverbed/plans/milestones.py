"""The life of each order: when it was placed, opened, closed or cancelled.

The fact is kept up by runs that read new loads only. A run appends, for every
order it saw, the earliest time of each milestone and the order's winning record
among the rows it read. The fact is the earliest and the best of them all, so
it is the same however loads are split into runs, and late records and repeated
loads need no rewriting (see :mod:`riverbed.sources.lasting`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit
from riverbed.operators.merges import newer_than_target
from riverbed.plans.order_cdc import merge_records, winner_order
from riverbed.plans.orders import order_documents
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from riverbed.sources.tables import read_table

#: Times that are the earliest update of an order in a status, or in any.
MILESTONES = {"placed_at": None, "open_at": "open", "closed_at": "closed", "cancelled_at": "cancelled"}

#: What a run stores for an order: its milestones, its best record and the newest load among those read.
RUN_SCHEMA = ("order_id bigint, placed_at timestamp, open_at timestamp, closed_at timestamp, cancelled_at timestamp, "
              "winner struct<rank: bigint, loaded: timestamp, file: string, row: bigint, element: int, status: string>, "
              "newest_load timestamp")


def milestones_seen(records: DataFrame) -> DataFrame:
    """One row per order among ``records``, in the form that runs store."""
    status = F.lower("status")
    position = [c.alias(name) for c, name in zip(winner_order(), ["rank", "loaded", "file", "row", "element"], strict=True)]
    return records.groupBy("order_id").agg(
        *[F.min("updated_at" if s is None else F.when(status == s, F.col("updated_at"))).alias(name) for name, s in MILESTONES.items()],
        F.min(F.struct(*position, status.alias("status"))).alias("winner"), F.max("ingestion_timestamp").alias("newest_load"))


def add_new_loads(payloads: DataFrame, path: str, before: dt.datetime | None = None) -> None:
    """One run: append the milestones of all rows loaded after the newest load in the fact under ``path``.

    With ``before``, rows loaded from then on are left to later runs. Days
    without a run are caught up by the next one.
    """
    stored = lasting_table(payloads.sparkSession, path, RUN_SCHEMA)
    if before is not None:
        payloads = payloads.filter(F.col("ingestion_timestamp") < ts_lit(before))
    new = newer_than_target(payloads, stored, "ingestion_timestamp", "newest_load")
    milestones_seen(merge_records(order_documents(new))).write.mode("append").parquet(path)


def milestones(stored: DataFrame) -> DataFrame:
    """The fact, one row per order, from what all runs have appended."""
    fact = stored.groupBy("order_id").agg(*[F.min(name).alias(name) for name in MILESTONES], F.min("winner").alias("winner"))
    hours = (F.unix_micros("closed_at") - F.unix_micros("placed_at")) / 3_600_000_000
    return fact.select("order_id", *MILESTONES, F.col("winner.status").alias("current_status"), hours.alias("hours_to_close"))


def order_milestones(spark: SparkSession, data_dir: str, daily_from: dt.date = dt.date(2026, 1, 2), days: int = 3) -> DataFrame:
    """The milestone fact after a run that builds it, one for each of the ``days`` from ``daily_from``, and a last one for what is left."""
    payloads, path = read_table(spark, data_dir, "order_payloads"), new_run_folder(spark, "order_milestones")
    for day in range(days + 1):
        add_new_loads(payloads, path, dt.datetime.combine(daily_from, dt.time()) + dt.timedelta(days=day))
    add_new_loads(payloads, path)
    return milestones(lasting_table(spark, path, RUN_SCHEMA))
