"""Data-quality jobs over the retail tables: business-rule splits, column tests and scorecards.

Rule splits return every input row with ``dlq_reason`` (NULL when clean) and
append the rejected rows to the workspace quarantine. Column tests return the
offending rows; no rows means the test passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import EMAIL_PATTERN, safe_int
from riverbed.operators import gates
from riverbed.operators import quality as q
from riverbed.operators.lookups import checked_broadcast
from riverbed.operators.payloads import get_path
from riverbed.plans.customers import customer_scd2_merge, duplicate_current_versions_from
from riverbed.plans.orders import chosen_documents, order_documents, stage_orders_from
from riverbed.session import new_run_folder
from riverbed.sources.sinks import quarantine_dirty, write_table
from riverbed.sources.sinks import publish as write_and_read
from riverbed.sources.tables import read_table

#: Charge statuses the payment processor may report.
CHARGE_STATUSES = ["succeeded", "failed", "pending", "refunded"]
#: ISO country code: exactly two capital letters.
COUNTRY_PATTERN = r"^[A-Z]{2}\z"


def charge_rules() -> list[q.Rule]:
    return [q.not_null_rule("order_id"),
            q.in_range_rule("amount", -100000, 100000),
            q.in_domain_rule("status", CHARGE_STATUSES, critical=False)]


def charge_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges flagged FAILED_QUALITY_CHECK when a critical rule fails."""
    charges = read_table(spark, data_dir, "charges").select("charge_id", "order_id", "amount", "status")
    flagged = q.flag_by_rules(charges, charge_rules(), "FAILED_QUALITY_CHECK")
    quarantine_dirty(flagged, "charges")
    return flagged


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes and failures of each charge rule in one pass, appended to the quality results table."""
    counts = q.rule_failure_counts(read_table(spark, data_dir, "charges"), charge_rules())
    return write_and_read(counts.withColumn("checked_at", F.current_timestamp()), "quality_results") \
        .drop("checked_at")


def order_rule_split(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Orders whose total is not subtotal + tax + shipping, or dated in the future, are quarantined."""
    chosen = chosen_documents(order_documents(read_table(spark, data_dir, "order_payloads")))
    orders = chosen.select("order_id", F.col("total_amount").alias("order_total"), "subtotal",
                           "tax_amount", "shipping_amount", F.to_date("created_at").alias("order_date"))
    rules = [q.Rule("total_matches", F.col("order_total")
                    == F.col("subtotal") + F.col("tax_amount") + F.col("shipping_amount")),
             q.Rule("not_future", F.col("order_date") <= F.lit(as_of))]
    flagged = q.flag_by_rules(orders, rules, "ORDER_RULE_VIOLATION")
    quarantine_dirty(flagged, "orders")
    return flagged


def customer_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty eligibility: at least 18 with a well-formed email."""
    feed = read_table(spark, data_dir, "customer_feed").select("customer_id", "updated_at", "age", "email")
    rules = [q.Rule("adult", F.col("age") >= 18), q.Rule("email", F.col("email").rlike(EMAIL_PATTERN))]
    flagged = q.flag_by_rules(feed, rules, "CUSTOMER_RULE_VIOLATION_LOYALTY")
    quarantine_dirty(flagged, "customers")
    return flagged


def payment_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments must equal their order's staged total; a payment without an order fails."""
    charges = read_table(spark, data_dir, "charges").select("charge_id", "order_id", "amount", "status")
    staged = stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads"))) \
        .select(F.col("order_id").alias("_oid"), "total_price_usd")
    j = charges.join(staged, charges["order_id"].cast("string") == staged["_oid"], "left")
    flagged = q.flag_by_rules(j, [q.Rule("amount_matches", F.col("amount") == F.col("total_price_usd"))],
                              "PAYMENT_AMOUNT_MISMATCH")
    out = flagged.select("charge_id", "order_id", "amount", "status", "dlq_reason")
    quarantine_dirty(out, "payments")
    return out


def conformed_stock(levels: DataFrame) -> DataFrame:
    return levels.select("sku_id", "warehouse_id", "snapshot_date", "is_active",
                         safe_int("quantity_on_hand").alias("quantity_on_hand"),
                         safe_int("reorder_point").alias("reorder_point"),
                         safe_int("max_capacity").alias("max_capacity"))


def inventory_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock must not be negative and the reorder point must sit below capacity."""
    rows = conformed_stock(read_table(spark, data_dir, "stock_levels"))
    rules = [q.Rule("stock", F.col("quantity_on_hand") >= 0),
             q.Rule("reorder", F.col("reorder_point") < F.col("max_capacity"))]
    flagged = q.flag_by_rules(rows, rules, "INVENTORY_RULE_VIOLATION").drop("is_active")
    quarantine_dirty(flagged, "inventory")
    return flagged


def return_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund lines may not exceed the quantity bought and need a reason."""
    chosen = chosen_documents(order_documents(read_table(spark, data_dir, "order_payloads")), with_doc=True)
    lines = get_path("doc", "line_items", "array<struct<line_id:int,quantity:int>>")
    refunds = chosen.select("order_id", lines.alias("lines"),
                            F.explode(get_path("doc", "refunds", "array<variant>")).alias("r"))
    rows = refunds.select(
        "order_id", get_path("r", "line_id", "int").alias("line_id"),
        get_path("r", "quantity", "int").alias("returned_quantity"),
        get_path("r", "reason", "string").alias("return_reason"), "lines")
    bought = F.element_at(F.filter("lines", lambda x: x["line_id"] == F.col("line_id")), 1)["quantity"]
    rows = rows.withColumn("purchased_quantity", bought).drop("lines")
    rules = [q.Rule("quantity", F.col("returned_quantity") <= F.col("purchased_quantity")),
             q.Rule("reason", F.length("return_reason") >= 1)]
    flagged = q.flag_by_rules(rows, rules, "RETURN_POLICY_VIOLATION")
    return flagged.select("order_id", "line_id", "returned_quantity", "purchased_quantity",
                          "return_reason", "dlq_reason")


def promotion_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions need start on or before end and a discount in (0, 100]."""
    chosen = chosen_documents(order_documents(read_table(spark, data_dir, "order_payloads")), with_doc=True)
    promo = chosen.filter(get_path("doc", "promotion", "map<string,variant>").isNotNull())
    rows = promo.select(
        "order_id", get_path("doc", "promotion.code", "string").alias("code"),
        get_path("doc", "promotion.discount_percentage", "decimal(5,2)").alias("discount_percentage"),
        F.to_date(get_path("doc", "promotion.starts_on", "string")).alias("start_date"),
        F.to_date(get_path("doc", "promotion.ends_on", "string")).alias("end_date"))
    rules = [q.Rule("dates", F.col("start_date") <= F.col("end_date")),
             q.Rule("discount", (F.col("discount_percentage") > 0) & (F.col("discount_percentage") <= 100))]
    return q.flag_by_rules(rows, rules, "PROMOTION_RULE_VIOLATION")


def order_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders must name a known customer and their subtotal must equal the sum of their lines."""
    chosen = chosen_documents(order_documents(read_table(spark, data_dir, "order_payloads")), with_doc=True)
    lines = get_path("doc", "line_items",
                     "array<struct<quantity:int,unit_price:decimal(12,2),discount_amount:decimal(12,2)>>")
    total = F.aggregate(F.coalesce(lines, F.array().cast(
        "array<struct<quantity:int,unit_price:decimal(12,2),discount_amount:decimal(12,2)>>")),
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: (acc + x["quantity"] * x["unit_price"] - x["discount_amount"]).cast("decimal(38,2)"))
    orders = chosen.select("order_id", "customer_id", "subtotal", total.alias("lines_total"))
    known = read_table(spark, data_dir, "customer_feed").select(
        F.col("customer_id").alias("_known")).distinct()
    j = orders.join(known, orders["customer_id"] == known["_known"], "left")
    rules = [q.Rule("customer", F.col("_known").isNotNull()),
             q.Rule("lines", F.col("subtotal") == F.col("lines_total"))]
    return q.flag_by_rules(j, rules, "ORDER_LINK_VIOLATION").drop("_known")


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and NULL charge ids."""
    charges = read_table(spark, data_dir, "charges")
    return q.check_unique(charges, "charge_id").unionByName(q.check_not_null(charges, "charge_id"))


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge statuses outside the accepted list (exact text), with counts."""
    charges = read_table(spark, data_dir, "charges")
    return q.check_accepted_values(charges, "status", CHARGE_STATUSES)


def order_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = order_documents(read_table(spark, data_dir, "order_payloads"))
    return docs.filter(F.col("is_valid_json") & F.col("order_id").isNotNull()).select("order_id")


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges naming an order that no valid order document carries."""
    charges = read_table(spark, data_dir, "charges")
    return q.check_relationships(charges, order_parent_keys(spark, data_dir), "order_id")


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active inventory rows with negative stock (the is-positive test)."""
    rows = conformed_stock(read_table(spark, data_dir, "stock_levels"))
    bad = q.check_range(rows, "quantity_on_hand", low=0, where=F.upper("is_active") == "Y")
    return bad.select("sku_id", "warehouse_id", "snapshot_date", "quantity_on_hand")


def text_pattern_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes (error) and emails (warn) of the wrong shape."""
    feed = read_table(spark, data_dir, "customer_feed")
    return q.check_text(feed, ["customer_id", "updated_at"],
                        [("country_code", COUNTRY_PATTERN, "error"), ("email", EMAIL_PATTERN, "warn")])


def null_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of each customer column, failing above 1 percent."""
    cols = ["first_name", "last_name", "email", "phone", "card_number", "age", "region",
            "accepts_marketing"]
    return q.null_completeness(read_table(spark, data_dir, "customer_feed"), cols, 1.0)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row scorecard of charges: NULL share, duplicate rate, unmapped methods, score."""
    charges = read_table(spark, data_dir, "charges")
    methods = read_table(spark, data_dir, "payment_methods").select(
        F.col("payment_method_code").alias("_code"), F.lit(True).alias("_mapped"))
    j = charges.join(checked_broadcast(methods), charges["payment_method_code"] == F.col("_code"), "left")
    cols = charges.columns
    null_cells = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    agg = j.agg(F.count(F.lit(1)).alias("rows"), F.sum(null_cells).alias("nulls"),
                F.countDistinct("charge_id").alias("ids"),
                F.count_if(F.col("_mapped").isNull()).alias("unmapped"),
                F.count_if(q.all_pass(charge_rules())).alias("clean"))
    rows = F.col("rows").cast("double")
    return agg.select(
        "rows",
        (F.lit(100.0) * F.col("nulls") / (rows * len(cols))).alias("null_percent"),
        (F.lit(1.0) - F.col("ids") / rows).alias("duplicate_rate"),
        (F.lit(100.0) * F.col("unmapped") / rows).alias("unmapped_percent"),
        (F.lit(100.0) * F.col("clean") / rows).alias("score"))


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build's data tests, one row per test with failures and status; the results are stored.

    The stock table is tested while its typed form is written. Callers that build on these tables
    pass the results to :func:`riverbed.operators.gates.stop_on_errors`.
    """
    stock = gates.RowTest("stock_quantity_positive", "quantity_on_hand < 0 AND upper(is_active) = 'Y'", "warn")
    levels = conformed_stock(read_table(spark, data_dir, "stock_levels"))
    _, results = gates.write_tested(levels, new_run_folder(spark, "stock_levels_typed"), [stock])
    tests = [
        ("charges_charge_id_unique", "error",
         q.check_unique(read_table(spark, data_dir, "charges"), "charge_id")),
        ("charges_status_accepted", "warn", accepted_values_check(spark, data_dir)),
        ("charges_order_id_relationship", "error", relationship_check(spark, data_dir)),
        ("customer_single_current", "error",
         duplicate_current_versions_from(customer_scd2_merge(spark, data_dir))),
    ]
    for name, severity, df in tests:
        row = df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), F.lit(severity).alias("severity"), "failures")
        results = results.unionByName(gates.with_status(row))
    return write_and_read(results, "test_results")


#: Target types of the ERP inventory text columns.
INVENTORY_TYPES = {"quantity_on_hand": "int", "reorder_point": "int", "max_capacity": "int",
                   "unit_cost": "decimal(12,2)", "snapshot_date": "date"}


def conform_inventory_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory text typed safely, load time in New York wall-clock time; failed conversions counted."""
    levels = read_table(spark, data_dir, "stock_levels").select(
        "sku_id", "warehouse_id", *INVENTORY_TYPES, "ingestion_timestamp")
    typed, failures = q.conform_table(levels, INVENTORY_TYPES,
                                      {"ingestion_timestamp": ("ingestion_local", "America/New_York")})
    write_table(failures, "inventory_conversion_failures")
    return typed.drop("ingestion_timestamp")
