"""Curated orders: merging raw order change records, full rebuilds, restores and replays.

The curated table holds one row per order: the record with the latest
``updated_at``, ties going to the earliest loaded. Because that rule is a
strict order, applying load batches one after another gives the same table as
picking each order's winner over all records at once; rebuilds and restores
use the one-pass form and incremental runs use :func:`merge_batch`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit
from pyspark.sql.window import Window

from riverbed.operators.lookups import checked_broadcast
from riverbed.operators.merges import first_per_key, merge_latest
from riverbed.plans.orders import order_documents
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from riverbed.sources.tables import read_table

SOURCE_SYSTEM = "SHOPIFY_ORDERS"
REPLAY_SOURCE = "REPLAY_SHOPIFY_ORDERS"
FILE_REPLAY_SOURCE = "FILE_REPLAY"
CURATED_COLUMNS = ["order_id", "customer_id", "status", "total_amount", "is_deleted",
                   "source_updated_at", "order_created_at", "source_system"]
#: Columns a replay may overwrite on an existing order.
REPLAY_UPDATES = ["status", "total_amount", "is_deleted", "source_updated_at"]


def merge_records(docs: DataFrame) -> DataFrame:
    """Documents that can merge: valid JSON with an integer order id and a parsable update time."""
    return (docs.filter(F.col("is_valid_json") & F.col("order_id").isNotNull()
                        & F.col("updated_at").isNotNull())
                .withColumn("is_deleted", F.coalesce("is_deleted", F.lit(False))))


def quarantined_records(docs: DataFrame) -> DataFrame:
    """Rows that cannot merge, with the raw text, lineage and a reason."""
    reason = (F.when(~F.col("is_valid_json"), F.lit("MALFORMED_JSON"))
              .when(F.col("order_id").isNull(), F.lit("MISSING_ORDER_ID"))
              .when(F.col("updated_at").isNull(), F.lit("INVALID_UPDATED_AT")))
    return (docs.withColumn("validation_error", reason)
                .filter(F.col("validation_error").isNotNull())
                .select(F.col("raw_payload"), "file_name", "file_row_number", "element_index",
                        "ingestion_timestamp", F.lit("orders_json").alias("source_system"),
                        "validation_error"))


def winner_order():
    """Latest update first, then earliest load (time, file, row, array position)."""
    return [-F.unix_micros("updated_at"), F.col("ingestion_timestamp"), F.col("file_name"),
            F.col("file_row_number"), F.coalesce(F.col("element_index"), F.lit(-1))]


def winners(records: DataFrame, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """One curated row per order from its winning record."""
    best = first_per_key(records.select("order_id", "customer_id", "status", "total_amount",
                                        "is_deleted", "updated_at", "created_at",
                                        "ingestion_timestamp", "file_name", "file_row_number",
                                        "element_index"),
                         ["order_id"], winner_order())
    return best.select("order_id", "customer_id", "status", "total_amount", "is_deleted",
                       F.col("updated_at").alias("source_updated_at"),
                       F.col("created_at").alias("order_created_at"),
                       F.lit(source_system).alias("source_system"))


def empty_curated(spark: SparkSession) -> DataFrame:
    schema = ("order_id bigint, customer_id bigint, status string, total_amount decimal(38,2), "
              "is_deleted boolean, source_updated_at timestamp, order_created_at timestamp, "
              "source_system string")
    return spark.createDataFrame([], schema)


def merge_batch(target: DataFrame, records: DataFrame, repair: bool = False,
                update_cols=None, insert_source: str | None = None,
                source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Merge one batch of records into the curated table; re-applying it changes nothing."""
    changes = winners(records, source_system)
    inserts = {"source_system": F.lit(insert_source)} if insert_source else None
    return merge_latest(target, changes, "order_id", "source_updated_at",
                        update_cols=update_cols, allow_equal=repair, insert_values=inserts)


def batch_ledger(records: DataFrame, quarantine: DataFrame, batch_unit: str = "hour") -> DataFrame:
    """One ledger row per load batch: bounds, records read, quarantined, inserted and updated.

    Inserted and updated counts follow the merge rule per order across batches
    in load order: an order's first batch inserts it, and a later batch updates
    it when its winner is strictly newer than everything before.
    """
    b = F.date_trunc(batch_unit, "ingestion_timestamp")
    per_order = (records.groupBy(b.alias("batch_start"), "order_id")
                 .agg(F.max("updated_at").alias("best")))
    w = Window.partitionBy("order_id").orderBy("batch_start")
    prior = F.max("best").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = per_order.select(
        "batch_start",
        prior.isNull().alias("inserted"),
        (prior.isNotNull() & (F.col("best") > prior)).alias("updated"))
    effects = flagged.groupBy("batch_start").agg(
        F.count_if("inserted").alias("rows_inserted"), F.count_if("updated").alias("rows_updated"))
    reads = records.groupBy(b.alias("batch_start")).agg(
        F.min("ingestion_timestamp").alias("low_watermark"),
        F.max("ingestion_timestamp").alias("high_watermark"),
        F.count(F.lit(1)).alias("rows_extracted"))
    rejects = quarantine.groupBy(b.alias("batch_start")).agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (reads.join(rejects, "batch_start", "full_outer").join(effects, "batch_start", "left")
                 .select("batch_start", "low_watermark", "high_watermark",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("rows_extracted", "rows_quarantined", "rows_inserted", "rows_updated")],
                         F.lit("COMPLETED").alias("status")))


def _write(df: DataFrame, spark: SparkSession, name: str) -> str:
    path = new_run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def stored_documents(payloads: DataFrame) -> DataFrame:
    """The typed documents of ``payloads``, parsed and written once for jobs that read them several times."""
    docs = order_documents(payloads).drop("doc")
    return docs.sparkSession.read.schema(docs.schema).parquet(_write(docs, docs.sparkSession, "order_documents"))


def order_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed order record into the curated orders table, batch by load hour.

    Writes the curated table, the quarantine of malformed and keyless records,
    and one ledger row per batch; returns the curated table as written.
    """
    docs = stored_documents(read_table(spark, data_dir, "order_payloads"))
    records = merge_records(docs)
    bad = quarantined_records(docs)
    _write(bad, spark, "orders_quarantine")
    _write(batch_ledger(records, bad), spark, "orders_ledger")
    curated = merge_batch(empty_curated(spark), records).select(*CURATED_COLUMNS)
    return spark.read.parquet(_write(curated, spark, "curated_orders"))


def rebuild_from(docs: DataFrame) -> DataFrame:
    return winners(merge_records(docs)).select(*CURATED_COLUMNS)


def rebuild_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: every raw order record forms one batch against an empty table."""
    docs = order_documents(read_table(spark, data_dir, "order_payloads"))
    return spark.read.parquet(_write(rebuild_from(docs), spark, "curated_orders_full"))


def restore_orders_as_of(spark: SparkSession, data_dir: str,
                         t: dt.datetime = dt.datetime(2025, 10, 15)) -> DataFrame:
    """The curated table as it stood at ``t``, recomputed from the immutable raw log."""
    payloads = read_table(spark, data_dir, "order_payloads").filter(
        F.col("ingestion_timestamp") <= ts_lit(t))
    return rebuild_from(order_documents(payloads))


class RecoveryRefused(RuntimeError):
    """A recovery was asked for a pipeline that is unknown, inactive or has no watermark."""


def check_recoverable(ledger: DataFrame, pipeline: str) -> None:
    """Refuse a pipeline with no ledger rows (unregistered) or no committed watermark.

    Every pipeline in the ledger counts as registered and active.
    """
    runs = ledger.filter(F.col("pipeline_id") == pipeline)
    if runs.isEmpty():
        raise RecoveryRefused(f"pipeline {pipeline} is not registered")
    committed = runs.filter(F.col("status").isin("COMPLETED", "REPLAYED") & F.col("high_watermark").isNotNull())
    if committed.isEmpty():
        raise RecoveryRefused(f"pipeline {pipeline} has no committed watermark")


def log_recovery(entries: DataFrame) -> None:
    """Write recovery log ``entries``: ``action``, ``scope`` and whatever else is known."""
    _write(entries.withColumn("logged_at", F.current_timestamp()), entries.sparkSession, "recovery_log")


def replayed_table(before: DataFrame, records: DataFrame, action: str, scope: str, **merge) -> DataFrame:
    """Merge ``records`` into the table ``before`` and write the result, a ledger row with what changed, and a recovery log entry."""
    spark = before.sparkSession
    before = spark.read.parquet(_write(before, spark, "curated_orders_before_replay"))
    after = merge_batch(before, records, update_cols=REPLAY_UPDATES, **merge).select(*CURATED_COLUMNS)
    after = spark.read.parquet(_write(after, spark, "curated_orders_after_replay"))
    row = lambda c: F.struct(*CURATED_COLUMNS).alias(c)
    pairs = after.select("order_id", row("new")).join(before.select("order_id", row("old")), "order_id", "left")
    ledger = pairs.agg(F.count_if(F.col("old").isNull()).alias("rows_inserted"),
                       F.count_if(F.col("old").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).alias("rows_updated"))
    about = [F.lit(action).alias("action"), F.lit(scope).alias("scope")]
    _write(ledger.select(*about, F.lit("REPLAYED").alias("status"), "*"), spark, "replay_ledger")
    log_recovery(spark.range(1).select(*about))
    return after


REPLAY_CUT = dt.datetime(2025, 10, 1)


def replay_order_range(spark: SparkSession, data_dir: str,
                       start: dt.datetime = dt.datetime(2025, 9, 1),
                       end: dt.datetime = dt.datetime(2025, 9, 30, 23, 59, 59, 999999),
                       repair: bool = False) -> DataFrame:
    """Replay records whose update time lies in [start, end] into the table as of the cut.

    Inserted orders are marked as replayed; an existing order takes the replay
    winner's status, amount, delete flag and time only when it is newer (or
    equal, with ``repair``). The table, a ledger row and a recovery log entry are written.
    """
    docs = order_documents(read_table(spark, data_dir, "order_payloads"))
    state = rebuild_from(docs.filter(F.col("ingestion_timestamp") < ts_lit(REPLAY_CUT)))
    records = merge_records(docs).filter(
        F.col("updated_at").between(ts_lit(start), ts_lit(end)))
    return replayed_table(state, records, "REPLAY_RANGE", f"{start} to {end}", repair=repair, insert_source=REPLAY_SOURCE)


def replay_order_file(spark: SparkSession, data_dir: str,
                      day: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Replay every record of one landed file into the table as of the cut.

    The file is the one first loaded on ``day`` with the most distinct rows
    (ties to the smallest name).
    """
    payloads = read_table(spark, data_dir, "order_payloads")
    files = (payloads.groupBy("file_name")
             .agg(F.min("ingestion_timestamp").alias("first_load"),
                  F.countDistinct("file_row_number").alias("rows"))
             .filter(F.to_date("first_load") == F.lit(day)))
    pick = files.orderBy(F.col("rows").desc(), F.col("file_name")).limit(1).select("file_name")
    docs = order_documents(payloads)
    state = rebuild_from(docs.filter(F.col("ingestion_timestamp") < ts_lit(REPLAY_CUT)))
    records = merge_records(docs).join(F.broadcast(pick), "file_name", "left_semi")
    return replayed_table(state, records, "REPLAY_FILE", str(pick.first()), insert_source=FILE_REPLAY_SOURCE)


def failed_order_batches(ledger: DataFrame) -> DataFrame:
    """FAILED batches of the order pipelines; other statuses are refused."""
    return ledger.filter((F.col("status") == "FAILED") & F.col("pipeline_id").startswith("orders_cdc"))


def records_in_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Load times (with their record counts) inside (low, high] of each batch; NULL high is open.

    Records are first counted per load time (one value per file load). Each
    batch is then spread over the UTC days its bounds cover, clamped to the
    days that hold loads, and joined to the load times on the day: an equi
    join, so neither side needs to be broadcast or compared pair by pair.
    """
    loads = records.groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("n"))
    first = loads.agg(F.min("ingestion_timestamp")).scalar()
    last = loads.agg(F.max("ingestion_timestamp")).scalar()
    days = batches.select(
        "*", F.explode(F.sequence(F.to_date(F.greatest(F.col("low_watermark"), first)),
                                  F.to_date(F.coalesce(F.col("high_watermark"), last)))).alias("_day"))
    keyed = loads.withColumn("_day", F.to_date("ingestion_timestamp"))
    cond = ((F.col("ingestion_timestamp") > F.col("low_watermark"))
            & (F.col("high_watermark").isNull() | (F.col("ingestion_timestamp") <= F.col("high_watermark"))))
    return keyed.join(days, "_day").filter(cond).drop("_day")


def replay_failed_batches(spark: SparkSession, data_dir: str, replays: str | None = None) -> DataFrame:
    """Replay FAILED order batches: merge their rows again and mark them REPLAYED.

    ``replays`` is the folder of the table of replayed batches, which lasts
    between runs: a second run with it finds no batch to replay. Writes the
    merged curated table, the ledger with those batches marked and a recovery log
    entry for each; returns one row per accepted batch with the number of
    records it covered.
    """
    ledger = read_table(spark, data_dir, "batch_runs")
    replays = replays or new_run_folder(spark, "replayed_batches")
    done = lasting_table(spark, replays, "batch_id string, pipeline_id string, status string, records bigint")
    batches = (failed_order_batches(ledger).join(done, "batch_id", "left_anti")
               .select("batch_id", "pipeline_id", "low_watermark", "high_watermark"))
    docs = stored_documents(read_table(spark, data_dir, "order_payloads"))
    records = merge_records(docs)
    counted = records_in_batches(records, batches)
    per_batch = (batches.join(counted.groupBy("batch_id").agg(F.sum("n").alias("records")),
                              "batch_id", "left")
                 .select("batch_id", "pipeline_id", F.lit("REPLAYED").alias("status"),
                         F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
    per_batch = spark.read.parquet(_write(per_batch, spark, "batches_of_replay"))
    loads = counted.select("ingestion_timestamp").distinct()
    replayed = records.join(checked_broadcast(loads), "ingestion_timestamp", "left_semi")
    _write(merge_batch(rebuild_from(docs), replayed).select(*CURATED_COLUMNS), spark, "curated_orders_replayed")
    log_recovery(per_batch.select(F.lit("REPLAY_BATCH").alias("action"), F.col("batch_id").alias("scope"), "records"))
    per_batch.write.mode("append").parquet(replays)
    marks = lasting_table(spark, replays, per_batch.schema).select("batch_id", F.lit(True).alias("_hit")).distinct()
    marked = ledger.join(marks, "batch_id", "left") \
        .withColumn("status", F.when(F.col("_hit"), F.lit("REPLAYED")).otherwise(F.col("status"))) \
        .drop("_hit")
    _write(marked, spark, "batch_ledger_replayed")
    return per_batch


def watermark_incremental_read(spark: SparkSession, data_dir: str,
                               first_run: dt.date = dt.date(2025, 7, 2),
                               last_run: dt.date = dt.date(2026, 1, 31),
                               failing_day: int = 13) -> DataFrame:
    """Daily incremental reads by load-time watermark, one ledger row per run.

    A run at midnight reads rows with low < load time <= run time; a completed
    run moves ``low`` to the greatest load time it read, a failed run (here the
    runs on day ``failing_day`` of each month) leaves it. Computed in one pass:
    load times are counted per day, each run's window is the span since the
    last completed run, found with windows over the (small) run calendar.
    """
    runs = (spark.sql(f"SELECT explode(sequence(DATE'{first_run}', DATE'{last_run}', INTERVAL 1 DAY)) AS d")
            .select(F.col("d").cast("timestamp").alias("run_at"))
            .withColumn("status", F.when(F.dayofmonth("run_at") == failing_day, "FAILED")
                        .otherwise("COMPLETED")))
    w = Window.orderBy("run_at")
    prev_done = F.max(F.when(F.col("status") == "COMPLETED", F.col("run_at"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("prev_completed_at", prev_done)
    loads = (read_table(spark, data_dir, "order_payloads")
             .groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("n")))
    # Each load time belongs to the first run at or after it.
    day = F.date_trunc("day", "ingestion_timestamp")
    loads = loads.withColumn("run_at", F.when(F.col("ingestion_timestamp") == day, day)
                             .otherwise(F.timestamp_add("DAY", F.lit(1), day)))
    span = runs.alias("r").join(
        loads.alias("l"),
        (F.col("l.run_at") <= F.col("r.run_at"))
        & (F.col("prev_completed_at").isNull() | (F.col("l.run_at") > F.col("prev_completed_at"))),
        "left")
    read = span.groupBy("r.run_at", "status", "prev_completed_at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.max("ingestion_timestamp").alias("max_read"))
    w2 = Window.orderBy("run_at")
    last_high = F.last(F.when(F.col("status") == "COMPLETED", F.col("high")), ignorenulls=True).over(
        w2.rowsBetween(Window.unboundedPreceding, -1))
    epoch = ts_lit(dt.datetime(1970, 1, 1))
    with_high = read.withColumn("high", F.col("max_read"))
    low = F.coalesce(last_high, epoch)
    out = with_high.withColumn("low_watermark", low)
    ledger = out.select("run_at", "low_watermark", F.coalesce("max_read", "low_watermark").alias("high_watermark"),
                        "rows_read", "status")
    return spark.read.parquet(_write(ledger, spark, "watermark_ledger")).select(*ledger.columns)


def replay_quarantine_from(target: DataFrame, dlq: DataFrame):
    """Merge quarantined order records marked fixed, after validating them again.

    ``dlq`` holds quarantined rows with their (possibly corrected) text in
    ``raw_payload``, lineage, and ``is_fixed``. Fixed rows are parsed and
    validated with the merge rules; the valid ones merge with the
    strictly-newer rule, the rest stay quarantined. Returns (next curated
    table, one report row per quarantined record with its replay status).
    """
    fixed = dlq.filter(F.coalesce("is_fixed", F.lit(False)))
    docs = order_documents(fixed.select("raw_payload", "file_name", "file_row_number", "ingestion_timestamp"))
    records = merge_records(docs)
    merged = merge_batch(target, records).select(*CURATED_COLUMNS)
    ok = (records.groupBy("file_name", "file_row_number", "ingestion_timestamp")
          .agg(F.count(F.lit(1)).alias("_docs")))
    failing = quarantined_records(docs).groupBy("file_name", "file_row_number", "ingestion_timestamp") \
        .agg(F.min("validation_error").alias("_still"))
    report = (dlq.join(ok, ["file_name", "file_row_number", "ingestion_timestamp"], "left")
                 .join(failing, ["file_name", "file_row_number", "ingestion_timestamp"], "left")
                 .select("file_name", "file_row_number", "ingestion_timestamp", "validation_error",
                         F.when(~F.coalesce("is_fixed", F.lit(False)), "NOT_FIXED")
                          .when(F.col("_still").isNull() & F.col("_docs").isNotNull(), "REPLAYED")
                          .otherwise("STILL_QUARANTINED").alias("replay_status"),
                         F.col("_still").alias("remaining_error")))
    return merged, report


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarantined orders that a data steward marked fixed into the curated orders; report what became of each record.

    The corrected text counts, or the received one where there is none. Records
    that are still invalid stay in quarantine. Both tables are written.
    """
    held = read_table(spark, data_dir, "quarantined_orders").select(
        F.coalesce("corrected_payload", "raw_payload").alias("raw_payload"), F.col("record_id").alias("file_name"),
        F.lit(1).cast("bigint").alias("file_row_number"), F.col("quarantined_at").alias("ingestion_timestamp"), "validation_error", "is_fixed")
    curated = rebuild_from(order_documents(read_table(spark, data_dir, "order_payloads")))
    merged, report = replay_quarantine_from(curated, held)
    _write(merged, spark, "curated_orders_after_replay")
    report = report.select(F.col("file_name").alias("record_id"), F.col("ingestion_timestamp").alias("quarantined_at"),
                           "validation_error", "replay_status", "remaining_error")
    return spark.read.parquet(_write(report, spark, "quarantine_replay_report"))
