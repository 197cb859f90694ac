"""Customer history: type 2 dimension, late-arriving placeholders, snapshots and deletions.

Profile changes land in ``customer_feed``. The type 2 history is built per
load day (one batch per UTC day of ``ingestion_timestamp``); the multi-day
build is a per-customer fold that gives the same versions as applying the
days one by one with :func:`riverbed.operators.merges.scd2_merge_batch`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbed.functions.keys import HASH_TS_FORMAT, hash_diff, md5_text, unknown_member_key
from riverbed.functions.timing import EPOCH, ts_lit
from riverbed.operators.merges import (apply_deletes, changed_rows, latest_per_key, scd2_fold,
                                       snapshot_by_timestamp)
from riverbed.plans import customer_runs
from riverbed.plans.marts import PROFILE_TIEBREAK, latest_customers
from riverbed.plans.order_cdc import REPLAY_SOURCE, merge_records, rebuild_from, replayed_table, stored_documents
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from riverbed.sources.sinks import publish, write_table
from riverbed.sources.tables import read_table

TRACKED = ["first_name", "last_name", "email"]
GHOST_NAME = "UNKNOWN_LATE_ARRIVING"
REAL_SOURCE = "SHOPIFY"
GHOST_SOURCE = "INFERRED_GHOST"


def version_key(customer_id, valid_from):
    """MD5 of the id text followed by the version start as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    return F.md5(F.concat(F.col(customer_id).cast("string"),
                          F.date_format(F.col(valid_from), HASH_TS_FORMAT)))


def ghost_key(customer_id):
    return F.md5(F.concat(F.col(customer_id).cast("string"), F.lit("GHOST")))


def daily_changes(feed: DataFrame) -> DataFrame:
    """One profile row per customer and load day: latest update, ties to the greatest checksum."""
    rows = (feed.withColumn("record_checksum", hash_diff(*TRACKED))
                .withColumn("batch_day", F.to_date("ingestion_timestamp")))
    return latest_per_key(rows.select("customer_id", "batch_day", "updated_at", "record_checksum",
                                      *TRACKED),
                          ["customer_id", "batch_day"],
                          [F.col("updated_at"), F.col("record_checksum")])


def customer_history_from(feed: DataFrame, ghosts: DataFrame | None = None) -> DataFrame:
    """Type 2 versions of every customer, optionally starting from placeholder members."""
    versions = scd2_fold(daily_changes(feed), "customer_id", "updated_at", "record_checksum",
                         "batch_day", TRACKED, initial=ghosts)
    return versions.withColumn(
        "surrogate_key",
        F.when(F.col("is_seed"), ghost_key("customer_id"))
         .otherwise(version_key("customer_id", "valid_from")))


def customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type 2 history of customer profiles, one row per version: a first run of :func:`customer_runs.add_changes` over all load days."""
    path = new_run_folder(spark, "customer_history")
    customer_runs.add_changes(read_table(spark, data_dir, "customer_feed"), path, daily_changes)
    hist = customer_runs.changes(lasting_table(spark, path, customer_runs.CHANGES))
    return hist.select(version_key("customer_id", "valid_from").alias("surrogate_key"), "customer_id", "first_name", "last_name", "email",
                       "record_checksum", "valid_from", "valid_to", "is_current")


def ghost_seeds(feed: DataFrame, order_records: DataFrame) -> DataFrame:
    """Placeholder members for customers that orders name before any profile arrives.

    Within a load day customers merge before orders, so a customer needs a
    placeholder exactly when the first day its orders landed is earlier than
    the first day its profile landed (or no profile ever did). A current
    version never disappears, so later order days cannot add another.
    """
    first_order = (order_records.filter(F.col("customer_id").isNotNull())
                   .groupBy("customer_id")
                   .agg(F.min(F.to_date("ingestion_timestamp")).alias("first_order_day")))
    first_profile = (feed.groupBy("customer_id")
                     .agg(F.min(F.to_date("ingestion_timestamp")).alias("first_profile_day")))
    need = (first_order.join(first_profile, "customer_id", "left")
            .filter(F.col("first_profile_day").isNull()
                    | (F.col("first_profile_day") > F.col("first_order_day"))))
    return need.select(
        "customer_id",
        F.lit(GHOST_NAME).alias("first_name"), F.lit(None).cast("string").alias("last_name"),
        F.lit(None).cast("string").alias("email"),
        hash_diff(F.lit(GHOST_NAME), F.lit(None).cast("string"), F.lit(None).cast("string"))
         .alias("record_checksum"),
        ts_lit(EPOCH).alias("valid_from"))


def late_arriving_from(feed: DataFrame, order_records: DataFrame) -> DataFrame:
    """The type 2 history with a placeholder for every customer that orders name before a profile; of orders, it reads customer and load time."""
    hist = customer_history_from(feed, ghost_seeds(feed, order_records))
    return hist.select("surrogate_key", "customer_id", "first_name", "last_name", "email",
                       "valid_from", "valid_to", "is_current",
                       F.when(F.col("is_seed"), F.lit(GHOST_SOURCE)).otherwise(F.lit(REAL_SOURCE))
                        .alias("source_system"))


def late_arriving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension where every customer an order names has a current row.

    Per load day: profiles merge, placeholders are added for customers that
    the day's orders name but the dimension lacks, then orders merge. A later
    real profile closes the placeholder. The dimension is written before the
    curated orders, so no order is ever without its customer.
    """
    feed = read_table(spark, data_dir, "customer_feed")
    docs = stored_documents(read_table(spark, data_dir, "order_payloads"))
    dimension = publish(late_arriving_from(feed, merge_records(docs)), "dim_customer_history")
    write_table(rebuild_from(docs), "curated_orders")
    return dimension


def replay_customer_domain(spark: SparkSession, data_dir: str,
                           cut: dt.datetime = dt.datetime(2025, 10, 1),
                           start: dt.datetime = dt.datetime(2025, 9, 1),
                           end: dt.datetime = dt.datetime(2025, 9, 30, 23, 59, 59, 999999)) -> DataFrame:
    """Replay one update-time range of the customer domain on the dimension as of ``cut``.

    The range's profiles apply as one extra batch after the start state, then
    placeholders for customers its orders name, then its orders; replaying the
    same range twice changes nothing, since an unchanged checksum opens nothing.
    The dimension and the curated orders are written, and the replay is logged.
    """
    feed = read_table(spark, data_dir, "customer_feed")
    docs = stored_documents(read_table(spark, data_dir, "order_payloads"))
    before = ts_lit(cut)
    start_feed = feed.filter(F.col("ingestion_timestamp") < before)
    start_docs = docs.filter(F.col("ingestion_timestamp") < before)
    in_range = F.col("updated_at").between(ts_lit(start), ts_lit(end))
    replay_day = F.lit(dt.date(9999, 12, 31))
    batch_rows = (feed.filter(in_range).withColumn("record_checksum", hash_diff(*TRACKED)))
    replay = latest_per_key(batch_rows.select("customer_id", "updated_at", "record_checksum", *TRACKED),
                            ["customer_id"], [F.col("updated_at"), F.col("record_checksum")]) \
        .withColumn("batch_day", replay_day)
    changes = daily_changes(start_feed).unionByName(replay.select(*daily_changes(start_feed).columns))
    # Placeholders: start-state order days, and the replay batch as the last day.
    start_orders = merge_records(start_docs).select("customer_id", "ingestion_timestamp")
    replay_orders = merge_records(docs).filter(in_range).select(
        "customer_id", F.lit("9999-12-31 00:00:00").cast("timestamp").alias("ingestion_timestamp"))
    all_feed = start_feed.select("customer_id", "ingestion_timestamp").unionByName(
        feed.filter(in_range).select("customer_id",
                                     F.lit("9999-12-31 00:00:00").cast("timestamp").alias("ingestion_timestamp")))
    ghosts = ghost_seeds(all_feed, start_orders.unionByName(replay_orders))
    hist = scd2_fold(changes, "customer_id", "updated_at", "record_checksum", "batch_day",
                     TRACKED, initial=ghosts)
    hist = hist.withColumn("surrogate_key", F.when(F.col("is_seed"), ghost_key("customer_id"))
                           .otherwise(version_key("customer_id", "valid_from")))
    hist = hist.select("surrogate_key", "customer_id", "first_name", "last_name", "email",
                       "valid_from", "valid_to", "is_current",
                       F.when(F.col("is_seed"), F.lit(GHOST_SOURCE)).otherwise(F.lit(REAL_SOURCE))
                        .alias("source_system"))
    dimension = publish(hist, "dim_customer_history")
    replayed_table(rebuild_from(start_docs), merge_records(docs).filter(in_range), "REPLAY_CUSTOMER_DOMAIN", f"{start} to {end}",
                   insert_source=REPLAY_SOURCE)
    return dimension


def duplicate_current_versions_from(history: DataFrame, key: str = "customer_id") -> DataFrame:
    return (history.filter("is_current").groupBy(key).agg(F.count(F.lit(1)).alias("current_rows"))
            .filter(F.col("current_rows") > 1))


def duplicate_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one current version; empty for a correct merge."""
    return duplicate_current_versions_from(customer_scd2_merge(spark, data_dir))


def overlapping_versions_from(history: DataFrame, key: str = "customer_id",
                              sk: str = "surrogate_key") -> DataFrame:
    """Ordered pairs (a, b) of versions with a.from <= b.from < a.to.

    A window pass first marks versions that any other version of the key
    overlaps (the running greatest end before them exceeds their start, or a
    version shares their start); only keys with such a version take part in the
    self join, so a correct history costs one sort and no pairing at all.
    """
    w = Window.partitionBy(key).orderBy("valid_from", sk)
    prior_end = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    same_start = F.count(F.lit(1)).over(Window.partitionBy(key, "valid_from")) > 1
    marked = history.select(key, sk, "valid_from", "valid_to",
                            ((prior_end > F.col("valid_from")) | same_start).alias("_hit"))
    suspects = marked.filter("_hit").select(key).distinct()
    cand = history.join(suspects, key, "left_semi").select(key, sk, "valid_from", "valid_to")
    a, b = cand.alias("a"), cand.alias("b")
    pairs = a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}"))
                   & (F.col(f"a.{sk}") != F.col(f"b.{sk}"))
                   & (F.col("a.valid_from") <= F.col("b.valid_from"))
                   & (F.col("b.valid_from") < F.col("a.valid_to")))
    return pairs.select(F.col(f"a.{key}").alias(key), F.col(f"a.{sk}").alias("a_surrogate_key"),
                        F.col(f"b.{sk}").alias("b_surrogate_key"),
                        F.col("a.valid_from").alias("a_valid_from"),
                        F.col("b.valid_from").alias("b_valid_from"))


def overlapping_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer versions whose validity overlaps; empty for a correct merge."""
    return overlapping_versions_from(customer_scd2_merge(spark, data_dir))


def apply_customer_deletes(spark: SparkSession, data_dir: str, hard: bool = False) -> DataFrame:
    """Soft-delete (close and flag) or hard-delete (remove all versions) deleted customers."""
    feed = read_table(spark, data_dir, "customer_feed")
    history = customer_scd2_merge(spark, data_dir)
    deletes = (feed.filter(F.col("is_deleted")).groupBy("customer_id")
               .agg(F.min("updated_at").alias("deleted_at")))
    out = apply_deletes(history, deletes, "customer_id", "deleted_at", hard=hard)
    return out.select("surrogate_key", "customer_id", "email", "valid_from", "valid_to",
                      "is_current", "is_deleted")


def customer_snapshot_history(spark: SparkSession, data_dir: str, first_cut: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """Timestamp snapshot: each distinct update time of a customer opens a version. One run up to ``first_cut``, one for the rest."""
    feed, path = read_table(spark, data_dir, "customer_feed"), new_run_folder(spark, "customer_updates")
    for before in (first_cut, None):
        customer_runs.add_updates(feed, path, before)
    versions = snapshot_by_timestamp(lasting_table(spark, path, feed.schema), "customer_id", "updated_at",
                                     [F.col("ingestion_timestamp"), F.col("email"),
                                      *[F.col(c) for c in PROFILE_TIEBREAK]])
    return versions.select("customer_id", "valid_from", "valid_to", "first_name", "last_name", "email",
                           "region", "accepts_marketing")


def changed_customer_rows(spark: SparkSession, data_dir: str,
                          cut: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """Incoming profiles whose delimited hash differs from the current one, or that are new."""
    feed = read_table(spark, data_dir, "customer_feed")
    before = F.col("ingestion_timestamp") < ts_lit(cut)
    out = changed_rows(latest_customers(feed.filter(before)), latest_customers(feed.filter(~before)),
                       "customer_id", ["first_name", "last_name", "email", "region"])
    return out.select("customer_id", "hash_diff", "is_new")


def customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed key per customer id, plus the shared unknown member (id NULL)."""
    feed = read_table(spark, data_dir, "customer_feed")
    ids = feed.select("customer_id").distinct().select("customer_id", md5_text("customer_id").alias("customer_sk"))
    unknown = spark.range(1).select(F.lit(None).cast("bigint").alias("customer_id"),
                                    unknown_member_key().alias("customer_sk"))
    return ids.unionByName(unknown)
