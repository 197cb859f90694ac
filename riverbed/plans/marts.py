"""The gold star schema: staged sources, customer and product dimensions, facts and summaries.

Each builder takes DataFrames and returns a lazy plan, so the whole nightly
build is one Catalyst graph per written table. Aggregations run before joins
wherever the join only needs a per-key summary, which keeps hot customers (a
guest account can place a tenth of all orders) from piling into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbed.functions.keys import md5_text, surrogate_key, unknown_member_key
from riverbed.functions.text import parse_flag, safe_int
from riverbed.functions.timing import ts_lit, date_key, date_of_key
from riverbed.operators.merges import latest_per_key
from riverbed.operators.payloads import get_path
from riverbed.plans.orders import chosen_documents, order_documents, stage_orders_from
from riverbed.operators.quality import check_not_null, check_unique
from riverbed.sources.sinks import overwrite_partitions, publish
from riverbed.session import new_run_folder
from riverbed.sources.tables import read_table

#: Segment thresholds on lifetime spend (USD).
VIP_FROM = 1000
ACTIVE_FROM = 100


# --------------------------------------------------------------------------- staging

def stage_customers_from(feed: DataFrame) -> DataFrame:
    """Renamed and typed profile rows; no deduplication."""
    return feed.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        "first_name", "last_name",
        F.col("email").alias("email_address"),
        parse_flag("accepts_marketing").alias("is_marketing_opt_in"),
        F.col("created_at").alias("created_at_utc"),
    )


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_customers_from(read_table(spark, data_dir, "customer_feed"))


#: Final tie-breakers among profile rows equal in update time, load time and email.
PROFILE_TIEBREAK = ["first_name", "last_name", "phone", "card_number", "age", "region", "country_code",
                    "accepts_marketing", "is_deleted", "created_at"]


def latest_customers(feed: DataFrame) -> DataFrame:
    """Latest profile row per customer: update time, then load time, then email (NULL least).

    Rows equal in all three are told apart by the remaining columns, so the
    choice never depends on row order.
    """
    return latest_per_key(feed, ["customer_id"],
                          [F.col("updated_at"), F.col("ingestion_timestamp"), F.col("email"),
                           *[F.col(c) for c in PROFILE_TIEBREAK]])


def stage_payments_from(charges: DataFrame) -> DataFrame:
    return charges.select(
        F.col("charge_id").alias("payment_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("amount").cast("decimal(12,2)").alias("payment_amount"),
        F.upper("currency").alias("currency_code"),
        F.lower("status").alias("payment_status"),
        "payment_method_code",
        F.col("created_at").alias("created_at_utc"),
    )


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with decimal amounts, upper-case currency and lower-case status."""
    return stage_payments_from(read_table(spark, data_dir, "charges"))


def stage_inventory_from(levels: DataFrame) -> DataFrame:
    return levels.select(
        F.col("sku_id").alias("product_sku"),
        "warehouse_id",
        F.to_date("snapshot_date", "yyyy-MM-dd").alias("snapshot_date"),
        F.coalesce(safe_int("quantity_on_hand"), F.lit(0)).alias("quantity_on_hand"),
        F.coalesce(F.upper("is_active") == "Y", F.lit(False)).alias("is_product_active"),
    )


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP stock rows: missing quantities become 0, active only for Y."""
    return stage_inventory_from(read_table(spark, data_dir, "stock_levels"))


# --------------------------------------------------------------------------- customers

def customer_value_from(feed: DataFrame, staged_orders: DataFrame,
                        vip: int = VIP_FROM, active: int = ACTIVE_FROM) -> DataFrame:
    """Lifetime uncancelled order count and spend per customer, with a segment."""
    customers = stage_customers_from(latest_customers(feed))
    spend = (staged_orders
             .filter(F.col("order_status") != "cancelled")
             .groupBy("customer_id")
             .agg(F.countDistinct("order_id").alias("lifetime_order_count"),
                  F.sum("total_price_usd").alias("lifetime_value_usd")))
    joined = customers.join(spend, "customer_id", "left")
    value = F.coalesce(F.col("lifetime_value_usd"), F.lit(0).cast("decimal(20,2)"))
    return joined.select(
        md5_text("customer_id").alias("customer_sk"),
        "customer_id", "first_name", "last_name", "email_address", "is_marketing_opt_in",
        F.col("created_at_utc").alias("customer_since_date"),
        F.coalesce(F.col("lifetime_order_count"), F.lit(0)).cast("bigint").alias("lifetime_order_count"),
        value.cast("decimal(20,2)").alias("lifetime_value_usd"),
        F.when(value >= vip, "VIP").when(value >= active, "Active").otherwise("Occasional")
         .alias("customer_segment"),
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lifetime order count, spend and VIP/Active/Occasional segment."""
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    return customer_value_from(read_table(spark, data_dir, "customer_feed"), staged)


def dim_customer_from(value: DataFrame) -> DataFrame:
    """Fill unknown text and flags, and add the -1 unknown member."""
    filled = value.select(
        "customer_sk", "customer_id",
        F.coalesce("first_name", F.lit("UNKNOWN")).alias("first_name"),
        F.coalesce("last_name", F.lit("UNKNOWN")).alias("last_name"),
        F.coalesce("email_address", F.lit("UNKNOWN")).alias("email_address"),
        F.coalesce("is_marketing_opt_in", F.lit(False)).alias("is_marketing_opt_in"),
        "customer_since_date", "lifetime_order_count", "lifetime_value_usd", "customer_segment")
    spark = value.sparkSession
    unknown = spark.range(1).select(
        unknown_member_key().alias("customer_sk"), F.lit("-1").alias("customer_id"),
        F.lit("UNKNOWN").alias("first_name"), F.lit("UNKNOWN").alias("last_name"),
        F.lit("UNKNOWN").alias("email_address"), F.lit(False).alias("is_marketing_opt_in"),
        ts_lit(dt.datetime(1900, 1, 1)).alias("customer_since_date"),
        F.lit(0).cast("bigint").alias("lifetime_order_count"),
        F.lit(0).cast("decimal(20,2)").alias("lifetime_value_usd"),
        F.lit("UNKNOWN").alias("customer_segment"))
    return filled.unionByName(unknown)


class DataTestError(AssertionError):
    """A data test with error severity failed."""


def require_key(df: DataFrame, column: str) -> None:
    """Unique and not-null tests on a key; raise when either finds rows."""
    bad = check_unique(df, column).unionByName(check_not_null(df, column))
    if not bad.isEmpty():
        raise DataTestError(f"{column} is not a unique, non-null key")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with the shared unknown member, written and key-tested."""
    dim = publish(dim_customer_from(customer_value(spark, data_dir)), "dim_customer")
    require_key(dim, "customer_sk")
    return dim


def known_customer_key(staged_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Staged orders with ``customer_sk``: MD5 of the id when the feed knows it, else the unknown key."""
    known = feed.select(F.col("customer_id").cast("string").alias("_known")).distinct()
    j = staged_orders.join(known, staged_orders["customer_id"] == known["_known"], "left")
    return j.withColumn("customer_sk", F.when(F.col("_known").isNotNull(), md5_text("customer_id"))
                        .otherwise(unknown_member_key())).drop("_known")


def enrich_orders_from(staged_orders: DataFrame, feed: DataFrame) -> DataFrame:
    customers = stage_customers_from(latest_customers(feed)).select(
        F.col("customer_id").alias("_cid"), "is_marketing_opt_in")
    j = staged_orders.join(customers, staged_orders["customer_id"] == customers["_cid"], "left")
    tax = F.coalesce("tax_price_usd", F.lit(0).cast("decimal(10,2)"))
    return j.select(
        md5_text("order_id").alias("order_sk"),
        F.when(F.col("_cid").isNotNull(), md5_text("customer_id")).otherwise(unknown_member_key())
         .alias("customer_sk"),
        "order_id", "customer_id", "order_status",
        F.col("is_marketing_opt_in").alias("is_customer_marketable"),
        "total_price_usd", "tax_price_usd",
        (F.col("total_price_usd") - tax).cast("decimal(11,2)").alias("net_revenue_usd"),
        "created_at_utc", "updated_at_utc")


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with hashed order and customer keys, marketing flag and net amount."""
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    return enrich_orders_from(staged, read_table(spark, data_dir, "customer_feed"))


# --------------------------------------------------------------------------- facts

def fact_orders_from(staged_orders: DataFrame, feed: DataFrame) -> DataFrame:
    keyed = known_customer_key(staged_orders, feed)
    return keyed.select(
        md5_text("order_id").alias("order_sk"), "order_id",
        date_key("created_at_utc").alias("date_sk"), "customer_sk", "order_status",
        F.coalesce("total_price_usd", F.lit(0).cast("decimal(10,2)")).alias("total_amount"))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulating order fact: date key, customer key, latest status and total; written."""
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    return publish(fact_orders_from(staged, read_table(spark, data_dir, "customer_feed")), "fact_orders")


def fact_sales_from(staged_orders: DataFrame, feed: DataFrame, keep_source: bool = False) -> DataFrame:
    """One fact row per staged order; with ``keep_source``, its load time and customer id too."""
    keyed = known_customer_key(staged_orders, feed)
    tax = F.coalesce("tax_price_usd", F.lit(0).cast("decimal(10,2)"))
    cols = [
        surrogate_key("order_id", "customer_id").alias("sales_sk"),
        date_key("created_at_utc").alias("date_sk"), "customer_sk",
        F.col("order_id").alias("degenerate_order_id"),
        F.coalesce(F.col("total_price_usd") - tax, F.lit(0)).cast("decimal(11,2)").alias("net_revenue"),
        tax.cast("decimal(10,2)").alias("tax_amount")]
    if keep_source:
        cols += ["source_inserted_at", "customer_id"]
    return keyed.select(*cols)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact at order grain: date key, customer key, net revenue and tax; written clustered by date."""
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    sales = fact_sales_from(staged, read_table(spark, data_dir, "customer_feed"))
    return publish(sales, "fact_sales", cluster_by=["date_sk"])


def fact_sales_lines_from(docs: DataFrame, keep_time: bool = False) -> DataFrame:
    """One row per line item of each order's chosen document; with ``keep_time``, the time of the order as ``sold_at`` too."""
    chosen = chosen_documents(docs, with_doc=True)
    lines = chosen.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "store_id", F.to_date("created_at").alias("sale_date"), F.col("created_at").alias("sold_at"),
        F.explode(get_path("doc", "line_items", "array<variant>")).alias("line"))
    qty = get_path("line", "quantity", "int")
    price = get_path("line", "unit_price", "decimal(12,2)")
    disc = get_path("line", "discount_amount", "decimal(12,2)")
    return lines.select(
        "order_id", get_path("line", "line_id", "int").alias("line_id"), "customer_id",
        get_path("line", "sku", "string").alias("product_sku"), "store_id", "sale_date",
        qty.alias("quantity"), price.alias("unit_price"), disc.alias("discount_amount"),
        (qty * price - disc).cast("decimal(24,2)").alias("net_amount"), *(["sold_at"] if keep_time else []))


def fact_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact at line grain: quantity times unit price less discount; written."""
    lines = fact_sales_lines_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    return publish(lines, "fact_sales_lines")


def fact_inventory_from(levels: DataFrame) -> DataFrame:
    """Quantity on hand per SKU, warehouse and day; disagreeing copies go to the latest file row."""
    typed = levels.select(
        F.col("sku_id").alias("product_sku"),
        F.trim("warehouse_id").try_cast("bigint").alias("warehouse_id"),
        F.to_date("snapshot_date", "yyyy-MM-dd").alias("snapshot_date"),
        F.coalesce(safe_int("quantity_on_hand"), F.lit(0)).alias("quantity_on_hand"),
        "source_file", "source_row_number")
    latest = latest_per_key(typed, ["product_sku", "warehouse_id", "snapshot_date"],
                            [F.col("source_file"), F.col("source_row_number")])
    return latest.select("product_sku", "warehouse_id", "snapshot_date", "quantity_on_hand")


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic inventory snapshot fact per SKU, warehouse and day; replaces only the loaded days."""
    fact = fact_inventory_from(read_table(spark, data_dir, "stock_levels"))
    path = new_run_folder(spark, "fact_inventory")
    overwrite_partitions(fact, path, ["snapshot_date"])
    return spark.read.parquet(path).select(*fact.columns)


def dim_product_from(levels: DataFrame) -> DataFrame:
    """One row per SKU from its latest snapshot, at its lowest-numbered warehouse."""
    rows = levels.select(
        "sku_id", F.trim("warehouse_id").try_cast("bigint").alias("wh"),
        F.to_date("snapshot_date", "yyyy-MM-dd").alias("snap"),
        F.coalesce(F.upper("is_active") == "Y", F.lit(False)).alias("is_product_active"),
        "category", "source_file", "source_row_number")
    w = Window.partitionBy("sku_id").orderBy(
        F.col("snap").desc(), F.col("wh").asc_nulls_last(), F.col("source_file").desc(),
        F.col("source_row_number").desc())
    best = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    products = best.select(
        md5_text("sku_id").alias("product_sk"), F.col("sku_id").alias("product_sku"),
        F.col("wh").cast("string").alias("warehouse_id"), "is_product_active",
        F.coalesce("category", F.lit("UNKNOWN")).alias("category"))
    unknown = levels.sparkSession.range(1).select(
        unknown_member_key().alias("product_sk"), F.lit("-1").alias("product_sku"),
        F.lit(None).cast("string").alias("warehouse_id"), F.lit(False).alias("is_product_active"),
        F.lit("UNKNOWN").alias("category"))
    return products.unionByName(unknown)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from inventory, plus the unknown member; written."""
    return publish(dim_product_from(read_table(spark, data_dir, "stock_levels")), "dim_product")


# --------------------------------------------------------------------------- summaries

def daily_revenue_by_segment_from(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily net revenue and order count by customer segment.

    The fact is first reduced to one row per (day, customer) so the join to the
    dimension never carries a hot customer's rows.
    """
    per_customer = (sales.groupBy("date_sk", "customer_sk")
                         .agg(F.sum("net_revenue").alias("rev"), F.count(F.lit(1)).alias("n")))
    j = per_customer.join(dim.select("customer_sk", "customer_segment"), "customer_sk", "left")
    return (j.groupBy(date_of_key("date_sk").alias("sale_date"),
                      F.coalesce("customer_segment", F.lit("UNKNOWN")).alias("customer_segment"))
             .agg(F.sum("rev").cast("decimal(38,2)").alias("net_revenue"),
                  F.sum("n").cast("bigint").alias("orders")))


def daily_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly gold summary: daily net revenue and orders by customer segment.

    Staged orders, the customer dimension and the sales fact are written
    first and the summary reads them; the revenue reconciliation test must
    pass before the summary is returned.
    """
    feed = read_table(spark, data_dir, "customer_feed")
    # Staged orders feed three tables and the test; they are written once and read back.
    staged = publish(stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads"))),
                     "stage_orders")
    dim = publish(dim_customer_from(customer_value_from(feed, staged)), "dim_customer")
    sales = publish(fact_sales_from(staged, feed), "fact_sales", cluster_by=["date_sk"])
    if not reconcile_revenue_from(staged, sales).isEmpty():
        raise DataTestError("staged order totals and the sales fact disagree")
    return daily_revenue_by_segment_from(sales, dim)


def reconcile_revenue_from(staged_orders: DataFrame, sales: DataFrame,
                           tolerance: float = 0.01) -> DataFrame:
    """Days whose staged totals and fact net + tax differ by more than the tolerance."""
    staged = (staged_orders.groupBy(F.to_date("created_at_utc").alias("day"))
              .agg(F.sum(F.coalesce("total_price_usd", F.lit(0))).alias("staged_total")))
    fact = (sales.groupBy(date_of_key("date_sk").alias("day"))
            .agg(F.sum(F.col("net_revenue") + F.col("tax_amount")).alias("fact_total")))
    j = staged.join(fact, "day", "full_outer")
    s = F.coalesce("staged_total", F.lit(0)).cast("decimal(38,2)")
    f = F.coalesce("fact_total", F.lit(0)).cast("decimal(38,2)")
    out = j.select("day", s.alias("staged_total"), f.alias("fact_total"),
                   (s - f).cast("decimal(38,2)").alias("difference"))
    return out.filter(F.abs("difference") > F.lit(tolerance))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue reconciliation test; no rows means the facts kept every cent."""
    feed = read_table(spark, data_dir, "customer_feed")
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    return reconcile_revenue_from(staged, fact_sales_from(staged, feed))


def inventory_balance_from(fact: DataFrame) -> DataFrame:
    """Stock summed across products per day, then averaged over the days of each month."""
    daily = (fact.groupBy("warehouse_id", "snapshot_date")
             .agg(F.sum("quantity_on_hand").alias("daily_on_hand")))
    return (daily.groupBy("warehouse_id", F.trunc("snapshot_date", "month").alias("month"))
            .agg(F.avg("daily_on_hand").cast("double").alias("avg_on_hand"),
                 F.count(F.lit(1)).alias("snapshots")))


def inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-additive stock balance per warehouse and month."""
    return inventory_balance_from(fact_inventory(spark, data_dir))


def revenue_kpis_from(lines: DataFrame, staged_orders: DataFrame, charges: DataFrame,
                      feed: DataFrame, spend: str = "10000.00") -> DataFrame:
    """Monthly GMV, discounts, taxes, refunds, net revenue and acquisition cost."""
    def month(c):
        return F.trunc(F.to_date(c), "month").alias("month")

    gross = (lines.groupBy(month("sale_date"))
             .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("gmv"),
                  F.sum("discount_amount").alias("discounts")))
    taxes = (staged_orders.groupBy(month("created_at_utc"))
             .agg(F.sum(F.coalesce("tax_price_usd", F.lit(0))).alias("taxes")))
    refunds = (charges.filter(F.lower("status") == "refunded").distinct()
               .groupBy(month("created_at")).agg((-F.sum("amount")).alias("refunds")))
    firsts = feed.groupBy("customer_id").agg(F.min("created_at").alias("first_seen"))
    newc = firsts.groupBy(month("first_seen")).agg(F.count(F.lit(1)).alias("new_customers"))
    j = gross.join(taxes, "month", "full_outer").join(refunds, "month", "full_outer") \
             .join(newc, "month", "full_outer")
    z = F.lit(0).cast("decimal(38,2)")
    g, d, t, r = [F.coalesce(F.col(c), z).cast("decimal(38,2)") for c in ("gmv", "discounts", "taxes", "refunds")]
    n = F.coalesce("new_customers", F.lit(0)).cast("bigint")
    return j.select(
        "month", g.alias("gmv"), d.alias("discounts"), t.alias("taxes"), r.alias("refunds"),
        (g - d - t - r).cast("decimal(38,2)").alias("net_revenue"), n.alias("new_customers"),
        F.when(n > 0, F.round(F.lit(spend).cast("decimal(38,2)") / n, 2))
         .cast("decimal(38,2)").alias("acquisition_cost"))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue KPIs from order lines, staged orders, refunds and new customers."""
    docs = order_documents(read_table(spark, data_dir, "order_payloads"))
    return revenue_kpis_from(fact_sales_lines_from(docs), stage_orders_from(docs),
                             read_table(spark, data_dir, "charges"),
                             read_table(spark, data_dir, "customer_feed"))
