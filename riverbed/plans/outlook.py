"""Planning reports that look across orders, customers and stock: revenue by region of the time, and stock-outs ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.lookups import resolve_dimension
from riverbed.operators.merges import first_per_key
from riverbed.plans.customers import customer_snapshot_history
from riverbed.plans.marts import fact_inventory_from
from riverbed.plans.orders import stage_orders
from riverbed.sources.tables import read_table


def revenue_by_region_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, customers and net revenue by the region that the customer had when ordering.

    Orders without a known region then count as UNKNOWN, so a month's regions add up to all its orders.
    """
    net = F.coalesce(F.col("total_price_usd") - F.coalesce("tax_price_usd", F.lit(0)), F.lit(0))
    orders = stage_orders(spark, data_dir).select("customer_id", "created_at_utc", net.alias("net"))
    versions = customer_snapshot_history(spark, data_dir).select(F.col("customer_id").cast("string").alias("id"), "valid_from", "valid_to", "region")
    placed = resolve_dimension(orders, versions, F.col("customer_id"), "id", "created_at_utc", "valid_from", "valid_to")
    month = F.to_date(F.date_trunc("month", "created_at_utc"))
    return (placed.groupBy(month.alias("month"), F.coalesce("region", F.lit("UNKNOWN")).alias("region"))
            .agg(F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"), F.sum("net").cast("decimal(38,2)").alias("revenue")))


def stockout_outlook(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Stock on hand per product at its latest snapshot, and how many days it lasts at the sales of the ``days`` before.

    Sales are summed per product and day before they meet the stock.
    """
    stock = fact_inventory_from(read_table(spark, data_dir, "stock_levels")).groupBy("product_sku", "snapshot_date").agg(
        F.sum("quantity_on_hand").cast("bigint").alias("on_hand"))
    latest = stock.groupBy("product_sku").agg(F.max_by(F.struct("snapshot_date", "on_hand"), "snapshot_date").alias("s")).select("product_sku", "s.*")
    sales = read_table(spark, data_dir, "stock_moves").filter("reason = 'SALE'").select("move_id", "sku_id", "moved_at", "qty_delta")
    sales = first_per_key(sales, ["move_id"], [F.col("moved_at"), F.col("sku_id"), F.col("qty_delta")])
    sold = sales.groupBy("sku_id", F.to_date("moved_at").alias("day")).agg(F.sum(-F.col("qty_delta")).alias("sold"))
    recent = ((F.col("product_sku") == F.col("sku_id")) & (F.col("day") < F.col("snapshot_date"))
              & (F.col("day") >= F.date_sub("snapshot_date", days)))
    found = latest.join(sold, recent, "left").groupBy("product_sku", "snapshot_date", "on_hand").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("units_sold"))
    cover = F.when(F.col("units_sold") > 0, F.greatest("on_hand", F.lit(0)) * F.lit(float(days)) / F.col("units_sold"))
    return found.withColumn("days_of_cover", cover)
