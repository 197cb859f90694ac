"""The star-schema sales fact: order lines with the keys of the versions that were valid at the sale.

A later move of a customer or a store opens a new version and leaves the keys of
earlier sales as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.keys import md5_text, unknown_member_key
from riverbed.functions.timing import date_key
from riverbed.operators.lookups import as_of_join, checked_broadcast
from riverbed.plans.customers import customer_snapshot_history, version_key
from riverbed.plans.marts import dim_product_from, fact_sales_lines_from
from riverbed.plans.orders import order_documents
from riverbed.plans.reference import location_snapshot_history
from riverbed.session import new_run_folder
from riverbed.sources.layout import write_along_curve
from riverbed.sources.sinks import publish
from riverbed.sources.tables import read_table

COLUMNS = ["order_id", "line_id", "date_sk", "customer_sk", "store_sk", "product_sk", "customer_region", "store_region", "quantity", "net_amount"]


def with_version(lines: DataFrame, versions: DataFrame, line_key: str, version_id: str, name: str) -> DataFrame:
    """Add ``<name>_sk`` and ``<name>_region`` of the version valid at ``sold_at``; without one, the unknown member."""
    sk, region = f"{name}_sk", f"{name}_region"
    known = versions.select(F.col(version_id).alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                            version_key(version_id, "valid_from").alias(sk), F.col("region").alias(region))
    found = as_of_join(lines, known, F.col(line_key).try_cast("bigint"), "_id", "sold_at", "_from", "_to")
    return found.withColumns({sk: F.coalesce(sk, unknown_member_key()), region: F.coalesce(region, F.lit("UNKNOWN"))}).drop("_from", "_to")


def sales_star_from(lines: DataFrame, customers: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """One row per line: ``lines`` with ``sold_at``, the versions of customers and stores, and the known ``product_sku`` values."""
    known = checked_broadcast(skus.select(F.col("product_sku").alias("_sku")).distinct())
    keyed = lines.join(known, F.col("product_sku") == F.col("_sku"), "left").withColumns({
        "date_sk": date_key("sold_at"), "product_sk": F.coalesce(md5_text("_sku"), unknown_member_key())}).drop("_sku")
    keyed = with_version(keyed, customers, "customer_id", "customer_id", "customer")
    return with_version(keyed, stores, "store_id", "location_id", "store").select(*COLUMNS)


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its keys, in files that filters on date, store or product can skip."""
    lines = fact_sales_lines_from(order_documents(read_table(spark, data_dir, "order_payloads")), keep_time=True)
    products = dim_product_from(read_table(spark, data_dir, "stock_levels"))
    star = publish(sales_star_from(lines, customer_snapshot_history(spark, data_dir), location_snapshot_history(spark, data_dir), products), "sales_star_unsorted")
    path = new_run_folder(spark, "sales_star")
    write_along_curve(star, path, ["date_sk", "store_sk", "product_sk"])
    return spark.read.schema(star.schema).parquet(path)
