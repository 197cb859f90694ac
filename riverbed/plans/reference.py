"""Reference data and slowly changing lookups: payment methods, stores, currencies, categories.

Stores come from monthly full extracts of ``locations``; their history is a
check snapshot (a version opens only when a tracked column changes) and a
change feed between consecutive extracts. Currencies follow a type 1 change
feed. Orders and payments look these up by key and, for stores, by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbed.functions.keys import HASH_TS_FORMAT
from riverbed.operators.lookups import (apply_fallback, checked_broadcast, lookup_small,
                                        resolve_hierarchy, resolve_surrogate_key, temporal_join)
from riverbed.operators.merges import change_feed, merge_scd1, snapshot_by_check
from riverbed.session import new_run_folder
from riverbed.sources.lasting import append_missing
from riverbed.sources.sinks import publish
from riverbed.plans.marts import stage_payments_from
from riverbed.plans.orders import order_documents, stage_orders_from
from riverbed.sources.tables import read_table

#: Columns whose change opens a new store version.
STORE_TRACKED = ["location_name", "store_manager_id", "region", "is_open"]
#: Columns compared between consecutive location extracts.
LOCATION_ATTRS = ["location_code", "location_name", "location_type", "store_manager_id", "region",
                  "is_open", "opened_on"]


def payment_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing fee per payment; unknown methods are UNMAPPED_METHOD and pay nothing."""
    payments = stage_payments_from(read_table(spark, data_dir, "charges"))
    methods = checked_broadcast(read_table(spark, data_dir, "payment_methods").select(
        F.col("payment_method_code").alias("_code"), "payment_method_name", "fee_percentage"))
    j = payments.join(methods, payments["payment_method_code"] == F.col("_code"), "left")
    rate = F.coalesce("fee_percentage", F.lit(0).cast("decimal(4,3)"))
    return j.select("payment_id", "order_id", "payment_method_code",
                    F.coalesce("payment_method_name", F.lit("UNMAPPED_METHOD")).alias("payment_method_name"),
                    "payment_amount",
                    (F.col("payment_amount") * rate).cast("decimal(17,5)").alias("fee_amount"))


def payment_method_lookup(spark: SparkSession, data_dir: str, max_rows: int = 100_000) -> DataFrame:
    """Payment method names onto charges, with a fallback and a warning only where nothing matched."""
    charges = read_table(spark, data_dir, "charges").select("charge_id", "payment_method_code")
    methods = read_table(spark, data_dir, "payment_methods")
    found = lookup_small(charges, methods, "payment_method_code", "payment_method_code",
                         "payment_method_name", "method_name", max_rows)
    return apply_fallback(found, "method_name", "UNMAPPED").select(
        "charge_id", "payment_method_code", "method_name", "method_name_warning")


def location_snapshot_history_from(locations: DataFrame) -> DataFrame:
    return snapshot_by_check(locations, "location_id", "extracted_at", STORE_TRACKED)


def location_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check snapshot of locations: versions open on tracked changes; vanished locations close."""
    return location_snapshot_history_from(read_table(spark, data_dir, "locations"))


def location_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, deletes and flagged update pairs between consecutive location extracts.

    Each extract is paired with the one before it by ordinal (the distinct
    extract times are few, so numbering them is a tiny single-partition job);
    one full outer join on (location, ordinal) diffs every pair at once.
    """
    locations = read_table(spark, data_dir, "locations")
    times = locations.select("extracted_at").distinct()
    ords = times.withColumn("ord", F.row_number().over(Window.orderBy("extracted_at")))
    ords = checked_broadcast(ords)
    loc = locations.join(ords, "extracted_at")
    before = loc.withColumn("ord", F.col("ord") + 1)
    feed = change_feed(before, loc, ["location_id", "ord"], LOCATION_ATTRS)
    dated = feed.join(ords, "ord", "inner")
    return dated.select("location_id", "extracted_at", "action", "is_update", "location_name",
                        "store_manager_id", "region", "is_open")


def _store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    return staged.select("order_id", "store_id", "created_at_utc",
                         F.col("store_id").try_cast("bigint").alias("_store"))


def order_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attributes valid at each order's creation time; fails on overlapping versions."""
    orders = _store_orders(spark, data_dir)
    versions = location_snapshot_history(spark, data_dir).select(
        "location_id", "valid_from", "valid_to", "region", "store_manager_id", "is_open")
    j = temporal_join(orders, versions, F.col("_store"), "location_id", "created_at_utc",
                      start="valid_from", end="valid_to", fact_id="order_id")
    return j.select("order_id", "store_id", "region", "store_manager_id", "is_open")


def resolve_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of the store version valid at order time; -1 and a warning on a miss."""
    orders = _store_orders(spark, data_dir)
    versions = location_snapshot_history(spark, data_dir).withColumn(
        "location_sk", F.md5(F.concat_ws("-", F.col("location_id").cast("string"),
                                         F.date_format("valid_from", HASH_TS_FORMAT))))
    j = resolve_surrogate_key(orders, versions, F.col("_store"), "store_id", "location_id", "location_sk",
                              "created_at_utc", "valid_from", "valid_to")
    return j.select("order_id", "location_sk", "location_sk_warning")


def category_parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent level of each product category; categories without one are orphans."""
    cats = read_table(spark, data_dir, "stock_levels").select("category").filter(
        F.col("category").isNotNull()).distinct()
    hierarchy = cats.filter(F.col("category").contains(" > ")).select(
        F.col("category").alias("child"),
        F.substring_index("category", " > ", 1).alias("parent_category"))
    out = resolve_hierarchy(cats, hierarchy.withColumnRenamed("child", "category"), "category",
                            "parent_category")
    return out.select("category", "parent_category", "parent_category_warning")


def currency_scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency rates as type 1: latest rate per currency, soft deletes, revival on insert; written."""
    feed = read_table(spark, data_dir, "fx_feed")
    return publish(merge_scd1(None, feed, "currency_code", "conversion_rate", "seq", "action", "changed_at"), "currencies")


def customer_segment_trail(spark: SparkSession, data_dir: str, vip: int = 1000, active: int = 100, trail: str | None = None) -> DataFrame:
    """Append-only trail of customer segment changes along each customer's order history.

    The running spend per customer is split into hour buckets: a prefix sum
    over a customer's buckets (few per customer) plus a running sum inside each
    bucket. A hot customer is therefore spread over many small window
    partitions. The previous step's spend is this step's minus its own amount,
    so a change needs no second window. ``trail`` is the folder of the trail,
    which lasts between runs: only changes that it lacks are appended, and
    all of it is returned.
    """
    feed = read_table(spark, data_dir, "customer_feed")
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    known = feed.select(F.col("customer_id").cast("string").alias("customer_id")).distinct()
    orders = (staged.filter(F.col("order_status") != "cancelled")
              .join(known, "customer_id", "left_semi")
              .select("customer_id", "order_id", "created_at_utc",
                      F.coalesce("total_price_usd", F.lit(0).cast("decimal(10,2)")).alias("amount"),
                      F.date_trunc("hour", "created_at_utc").alias("bucket")))
    buckets = orders.groupBy("customer_id", "bucket").agg(F.sum("amount").alias("bucket_total"))
    wb = Window.partitionBy("customer_id").orderBy("bucket")
    buckets = buckets.select(
        "customer_id", "bucket",
        F.coalesce(F.sum("bucket_total").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        (F.row_number().over(wb) == 1).alias("first_bucket"))
    wi = (Window.partitionBy("customer_id", "bucket").orderBy("created_at_utc", "order_id")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (orders.join(buckets, ["customer_id", "bucket"])
             .withColumn("running", F.col("offset") + F.sum("amount").over(wi))
             .withColumn("first_step", F.col("first_bucket") & (F.row_number().over(
                 Window.partitionBy("customer_id", "bucket").orderBy("created_at_utc", "order_id")) == 1)))

    def segment(v):
        return F.when(v >= vip, "VIP").when(v >= active, "Active").otherwise("Occasional")

    now, before = segment(F.col("running")), segment(F.col("running") - F.col("amount"))
    changes = steps.filter(F.col("first_step") | (now != before)).select(
        "customer_id", now.alias("customer_segment"), F.col("created_at_utc").alias("changed_at"))
    trail = trail or new_run_folder(spark, "customer_segment_trail")
    append_missing(changes, trail, ["customer_id", "changed_at", "customer_segment"], "segment_changes")
    return spark.read.schema(changes.schema).parquet(trail)
