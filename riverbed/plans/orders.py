"""Order change records: from landed JSON text to typed documents and staged orders.

Every order job starts here. The landed ``order_payloads`` table holds one
JSON line per row with its file lineage; a line may hold one order or an
array of orders, and about one in three hundred is cut off. The text is parsed
once into VARIANT, arrays are split, and fields are read by path, so malformed
lines flow to quarantine in the same pass instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.merges import latest_per_key
from riverbed.operators.payloads import get_path, split_documents
from riverbed.sources.sinks import write_table
from riverbed.sources.tables import read_table, spread

LINEAGE = ["file_name", "file_row_number", "ingestion_timestamp"]


def order_documents(payloads: DataFrame) -> DataFrame:
    """One row per JSON document of every landed row (invalid lines kept with ``doc`` NULL).

    Adds the typed order fields: ``order_id`` and ``customer_id`` as bigint
    (``customer_id`` or, in schema version 2, ``customer.id``; numeric text is
    accepted), money as decimal(38,2), times as UTC timestamps, ``store_id``
    with empty text as NULL.
    """
    docs = split_documents(spread(payloads), "raw_payload")
    d = "doc"
    return docs.select(
        "raw_payload", *LINEAGE, "is_valid_json", "element_index", d,
        get_path(d, "order_id", "bigint").alias("order_id"),
        F.coalesce(get_path(d, "customer_id", "bigint"),
                   get_path(d, "customer.id", "bigint")).alias("customer_id"),
        F.nullif(get_path(d, "store_id", "string"), F.lit("")).alias("store_id"),
        get_path(d, "status", "string").alias("status"),
        get_path(d, "created_at", "timestamp").alias("created_at"),
        get_path(d, "updated_at", "timestamp").alias("updated_at"),
        get_path(d, "subtotal", "decimal(38,2)").alias("subtotal"),
        get_path(d, "tax_amount", "decimal(38,2)").alias("tax_amount"),
        get_path(d, "shipping_amount", "decimal(38,2)").alias("shipping_amount"),
        get_path(d, "total_amount", "decimal(38,2)").alias("total_amount"),
        get_path(d, "is_deleted", "boolean").alias("is_deleted"),
        get_path(d, "schema_version", "int").alias("schema_version"),
        get_path(d, "channel", "string").alias("channel"),
    )


def load_order_position() -> list:
    """Columns that order landed rows by load: time, file, row, array position."""
    return [F.col("ingestion_timestamp"), F.col("file_name"), F.col("file_row_number"),
            F.coalesce(F.col("element_index"), F.lit(-1))]


#: Typed fields of a document, carried by staging (the raw text and VARIANT are left behind).
STAGED_FIELDS = ["customer_id", "store_id", "status", "created_at", "updated_at", "subtotal", "tax_amount",
                 "shipping_amount", "total_amount", "is_deleted", "schema_version", "channel"]


def chosen_documents(docs: DataFrame, extra_keys=(), with_doc: bool = False) -> DataFrame:
    """The document staging keeps per order: the latest loaded (time, file, row, position).

    Only the typed fields travel through the per-order aggregate; the parsed
    document comes along only when a caller needs nested fields
    (``with_doc``), since it is by far the widest column.
    """
    keyed = docs.filter(F.col("is_valid_json") & F.col("order_id").isNotNull())
    cols = [*extra_keys, "order_id", *LINEAGE, "element_index", *STAGED_FIELDS] + (["doc"] if with_doc else [])
    return latest_per_key(keyed.select(*cols), [*extra_keys, "order_id"], load_order_position())


def stage_orders_from(docs: DataFrame, extra_keys=()) -> DataFrame:
    """Staged orders from parsed documents: ids as text, money as decimal(10,2)."""
    chosen = chosen_documents(docs, extra_keys)
    return chosen.select(*extra_keys,
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "store_id",
        F.col("status").alias("order_status"),
        F.col("created_at").alias("created_at_utc"),
        F.col("updated_at").alias("updated_at_utc"),
        F.col("total_amount").cast("decimal(10,2)").alias("total_price_usd"),
        F.col("tax_amount").cast("decimal(10,2)").alias("tax_price_usd"),
        F.col("ingestion_timestamp").alias("source_inserted_at"),
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed record per order by load time, typed for the marts."""
    return stage_orders_from(order_documents(read_table(spark, data_dir, "order_payloads")))


def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line item of every valid document; orders without lines keep one NULL row."""
    docs = order_documents(read_table(spark, data_dir, "order_payloads")).filter("is_valid_json")
    lines = docs.select("order_id", "file_name", "file_row_number",
                        F.posexplode_outer(get_path("doc", "line_items", "array<variant>"))
                        .alias("line_index", "line"))
    return lines.select(
        "order_id", "file_name", "file_row_number",
        F.col("line_index").cast("int").alias("line_index"),
        get_path("line", "line_id", "int").alias("line_id"),
        get_path("line", "sku", "string").alias("sku"),
        get_path("line", "quantity", "int").alias("quantity"),
        get_path("line", "unit_price", "decimal(12,2)").alias("unit_price"),
        get_path("line", "discount_amount", "decimal(12,2)").alias("discount_amount"),
    )


def order_fields_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order fields from payloads of mixed schema versions, each by its own path map.

    Version 2 documents carry the customer as an object; they read
    ``customer.id`` and ``customer.email`` where version 1 reads
    ``customer_id``. Documents where a present value failed to convert are
    written to the workspace quarantine as well.
    """
    from riverbed.operators.payloads import extract_versioned

    docs = split_documents(spread(read_table(spark, data_dir, "order_payloads")), "raw_payload",
                           keep_invalid=False)
    version = get_path("doc", "schema_version", "int")
    base = {
        "order_id": ("order_id", "bigint"),
        "customer_id": ("customer_id", "bigint"),
        "status": ("status", "string"),
        "store_id": ("store_id", "string"),
        "total_amount": ("total_amount", "decimal(38,2)"),
        "updated_at": ("updated_at", "timestamp"),
    }
    overrides = {2: {"customer_id": ("customer.id", "bigint"),
                     "customer_email": ("customer.email", "string")}}
    docs = docs.withColumn("schema_version", version)
    raw_base = {f"_raw_{k}": (path, "variant") for k, (path, _) in base.items()}
    raw_over = {v: {f"_raw_{k}": (path, "variant") for k, (path, _) in o.items()} for v, o in overrides.items()}
    typed = extract_versioned(docs, "doc", F.col("schema_version"), base, overrides)
    both = extract_versioned(typed, "doc", F.col("schema_version"), raw_base, raw_over)
    names = list(dict.fromkeys([*base, *[k for o in overrides.values() for k in o]]))
    failed = F.lit(False)
    for k in names:
        raw = F.col(f"_raw_{k}")
        failed = failed | (raw.isNotNull() & ~F.is_variant_null(raw) & F.col(k).isNull())
    flagged = both.withColumn("_failed", failed)
    cols = ["order_id", "schema_version", "customer_id", "customer_email", "status", "store_id", "total_amount",
            "updated_at"]
    write_table(flagged.filter("_failed").select("raw_payload", "file_name", "file_row_number",
                                                 "ingestion_timestamp", F.lit("FAILED_CONVERSION").alias("reason")),
                "orders_conversion_quarantine")
    return flagged.select(*cols)
