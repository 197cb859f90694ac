"""Customer histories in tables that last between runs.

Only the start of a version is stored; it ends where the customer's next one
starts. So a version that comes late cuts the one it falls into, and no stored row
is changed. A run reads the profiles loaded after those that the history has seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import OPEN_END, ts_lit
from riverbed.operators.merges import latest_per_key, newer_than_target, scd2_fold
from riverbed.sources.lasting import lasting_table

#: Starts of type 2 versions: a profile whose tracked columns differ from the one before.
CHANGES = ("customer_id bigint, valid_from timestamp, record_checksum string, first_name string, last_name string, email string, "
           "seen_until timestamp")


def _new_loads(feed: DataFrame, stored: DataFrame, seen: str, before: dt.datetime | None) -> DataFrame:
    if before is not None:
        feed = feed.filter(F.col("ingestion_timestamp") < ts_lit(before))
    return newer_than_target(feed, stored, "ingestion_timestamp", seen)


def add_changes(feed: DataFrame, path: str, daily_changes: Callable[[DataFrame], DataFrame], before: dt.datetime | None = None) -> None:
    """One run: apply the load days since the last run to each customer's current version and append the versions that open.

    Opening a version closes the one before, so both happen at once or not at
    all. Runs end at midnight UTC, as a day is applied whole; ``daily_changes``
    gives a customer's row of each day.
    """
    stored = lasting_table(feed.sparkSession, path, CHANGES)
    new = _new_loads(feed, stored, "seen_until", before)
    seen_until = new.agg(F.max("ingestion_timestamp")).scalar()
    current = None
    if not stored.isEmpty():
        touched = new.select("customer_id").distinct()
        current = latest_per_key(stored, ["customer_id"], ["valid_from"]).join(touched, "customer_id", "left_semi")
    tracked = ["first_name", "last_name", "email"]
    opened = scd2_fold(daily_changes(new), "customer_id", "updated_at", "record_checksum", "batch_day", tracked, initial=current).filter("NOT is_seed")
    rows = opened.select("customer_id", "valid_from", "record_checksum", *tracked, seen_until.alias("seen_until"))
    rows.write.mode("append").parquet(path)


def changes(stored: DataFrame) -> DataFrame:
    """The type 2 history from what runs have appended."""
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    rows = stored.dropDuplicates(["customer_id", "valid_from"]).withColumn("next", following).drop("seen_until")
    return rows.withColumns({"valid_to": F.coalesce("next", ts_lit(OPEN_END)), "is_current": F.col("next").isNull()}).drop("next")


def add_updates(feed: DataFrame, path: str, before: dt.datetime | None = None) -> None:
    """One run: append the profile updates loaded since the last run, repeated rows once."""
    new = _new_loads(feed, lasting_table(feed.sparkSession, path, feed.schema), "ingestion_timestamp", before)
    new.distinct().write.mode("append").parquet(path)
