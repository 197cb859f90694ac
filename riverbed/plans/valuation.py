"""Money at the value of its day: charges in US dollars, and what products earned over their cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.lookups import resolve_dimension
from riverbed.operators.merges import first_per_key, latest_per_key
from riverbed.plans.marts import fact_sales_lines_from
from riverbed.plans.orders import order_documents
from riverbed.sources.tables import read_table


def rate_periods(feed: DataFrame) -> DataFrame:
    """The rate of each currency from one change (``valid_from``) up to the next (``valid_to``, NULL for the last).

    Of the changes made so far the one with the greatest ``seq`` decides, an
    insert before a delete; a deleted currency has a NULL rate.
    """
    insert = F.col("action") == "INSERT"
    change = F.struct("seq", insert.alias("insert"), F.when(insert, F.col("conversion_rate")).alias("rate"))
    points = (feed.filter("changed_at IS NOT NULL AND seq IS NOT NULL").groupBy("currency_code", F.col("changed_at").alias("valid_from"))
              .agg(F.max(change).alias("change")))
    in_time = Window.partitionBy("currency_code").orderBy("valid_from")
    return points.select("currency_code", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
                         F.max("change").over(in_time)["rate"].alias("conversion_rate"))


def charge_amounts_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charge in US dollars at the rate valid when it was made, with a warning where none is known.

    Rates are laid out by day, so charges meet those of their own day only and
    a currency with many charges is spread over its days.
    """
    charges = first_per_key(read_table(spark, data_dir, "charges").select("charge_id", "amount", "currency", "created_at"), ["charge_id"],
                            [F.col("created_at"), F.col("currency"), F.col("amount")])
    charges = charges.withColumn("currency_code", F.upper(F.trim("currency"))).withColumn("day", F.to_date("created_at"))
    last = charges.agg(F.max("day")).scalar()
    rates = rate_periods(read_table(spark, data_dir, "fx_feed")).filter("currency_code <> 'USD'").withColumn("last", last)
    rates = rates.filter(F.to_date("valid_from") <= F.col("last")).select(
        "currency_code", "valid_from", "valid_to", "conversion_rate",
        F.explode(F.sequence(F.to_date("valid_from"), F.least(F.to_date("valid_to"), "last"))).alias("day"))
    c, r = charges.alias("c"), rates.alias("r")
    valid = ((F.col("c.currency_code") == F.col("r.currency_code")) & (F.col("c.day") == F.col("r.day"))
             & (F.col("created_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    rate = F.when(F.col("c.currency_code") == "USD", F.lit(1)).otherwise(F.col("conversion_rate")).cast("decimal(18,6)")
    return c.join(r, valid, "left").select("charge_id", "c.currency_code", rate.alias("conversion_rate"), "amount").select(
        "charge_id", "currency_code", "conversion_rate",
        F.round(F.col("amount") * F.col("conversion_rate"), 2).cast("decimal(38,2)").alias("amount_usd"),
        F.when(F.col("conversion_rate").isNull(), "MISSING_BUSINESS_KEY_currency_code").alias("conversion_rate_warning"))


def unit_costs(levels: DataFrame) -> DataFrame:
    """Unit cost per SKU from one stock snapshot (``valid_from``) up to the next (``valid_to``, NULL for the last).

    A SKU in several warehouses costs what the one with the lowest number says.
    """
    typed = levels.select("sku_id", F.try_to_date("snapshot_date", "yyyy-MM-dd").alias("valid_from"), "warehouse_id", "source_file",
                          "source_row_number", F.trim("unit_cost").try_cast("decimal(12,2)").alias("unit_cost"))
    place = F.trim("warehouse_id").try_cast("bigint")
    best = latest_per_key(typed.filter("valid_from IS NOT NULL AND sku_id IS NOT NULL"), ["sku_id", "valid_from"],
                          [-place, F.col("source_file"), F.col("source_row_number")])
    return best.select("sku_id", "valid_from", F.lead("valid_from").over(Window.partitionBy("sku_id").orderBy("valid_from")).alias("valid_to"), "unit_cost")


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross profit and margin of each product at the unit cost valid on the day of each sale.

    Sales are summed per product and day before they meet the costs. Lines
    without a known cost are counted, not valued.
    """
    lines = fact_sales_lines_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    days = lines.groupBy("product_sku", "sale_date").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("net_amount").alias("revenue"))
    costs = unit_costs(read_table(spark, data_dir, "stock_levels"))
    costed = resolve_dimension(days, costs, F.col("product_sku"), "sku_id", "sale_date", "valid_from", "valid_to")
    known = F.col("unit_cost").isNotNull()
    total = lambda x, t: F.coalesce(F.sum(F.when(known, x)), F.lit(0)).cast(t)
    sums = costed.groupBy("product_sku").agg(
        total(F.col("units"), "bigint").alias("units"), total(F.col("revenue"), "decimal(38,2)").alias("revenue"),
        total(F.col("units") * F.col("unit_cost"), "decimal(38,2)").alias("cost"),
        F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).alias("uncosted_lines"))
    profit = (F.col("revenue") - F.col("cost")).cast("decimal(38,2)")
    return sums.select("product_sku", "units", "revenue", "cost", profit.alias("gross_profit"),
                       F.try_divide(profit.cast("double"), F.col("revenue").cast("double")).alias("gross_margin_pct"), "uncosted_lines")
