"""Jobs whose tables last between runs: any split into runs, failures, replays and reruns give the same tables.

The order records here are made up.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from riverbed.operators.merges import lookback_filter, newer_than_target, snapshot_by_timestamp
from riverbed.plans import customer_runs, customers, ingest, marts, milestones, operations, order_cdc, recovery, reference, sales_runs
from riverbed.plans.orders import order_documents, stage_orders_from
from riverbed.session import new_run_folder
from riverbed.sources.lasting import lasting_table
from tests.conftest import data_root


def payload(order, status, updated, loaded, row=1, total=10, customer=1):
    """One landed line; days count from 2025-09-01."""
    at = lambda day: dt.datetime(2025, 9, 1) + dt.timedelta(days=day)
    text = json.dumps({"order_id": order, "customer_id": customer, "status": status, "total_amount": total, "tax_amount": 1,
                       "created_at": at(0).isoformat() + "Z", "updated_at": at(updated).isoformat() + "Z"})
    return text, f"f{loaded}", row, str(at(loaded) + dt.timedelta(hours=3))


def landed(spark, rows):
    df = spark.createDataFrame(rows, "raw_payload string, file_name string, file_row_number long, loaded string")
    return df.select("raw_payload", "file_name", "file_row_number", F.to_timestamp("loaded").alias("ingestion_timestamp"))


ROWS = [payload(1, "Open", 1, 1), payload(1, "closed", 4, 4), payload(1, "pending", 0, 6), payload(1, "OPEN", 0.5, 7),
        payload(2, "cancelled", 2, 2), payload(2, "open", 2, 5, total=99), payload(3, None, 3, 3, row=2), payload(3, None, 3, 3, row=2),
        ('{"order_id": 4, "cut', "f5", 9, "2025-09-06 03:00:00"), ('{"status": "open"}', "f6", 9, "2025-09-07 03:00:00"),
        payload(5, "open", 5, 5, row=3), payload(5, "closed", 5.25, 8)]


def test_milestones_do_not_depend_on_runs(spark):
    payloads = landed(spark, ROWS)
    found = []
    for ends in ([], [3, 5, 6, 7, 8, 9], [6, 6, 2]):
        path = new_run_folder(spark, "milestones")
        for end in ends:
            milestones.add_new_loads(payloads, path, dt.datetime(2025, 9, 1) + dt.timedelta(days=end))
        milestones.add_new_loads(payloads, path)
        stored = lasting_table(spark, path, milestones.RUN_SCHEMA)
        rows = stored.count()
        milestones.add_new_loads(payloads, path)  # nothing is newer than the fact, so nothing is read
        assert lasting_table(spark, path, milestones.RUN_SCHEMA).count() == rows
        found.append(sorted(milestones.milestones(stored).collect()))
    assert found[0] == found[1] == found[2]
    one, two, three, five = found[0]
    assert (one.current_status, one.hours_to_close) == ("closed", 96.0) and one.open_at < one.closed_at and one.open_at > one.placed_at
    assert two.current_status == "cancelled" and two.closed_at is None and two.open_at == two.cancelled_at
    assert three.current_status is None and three.hours_to_close is None and five.hours_to_close == 6.0


def test_only_newer_rows_are_scanned(spark, tmp_path, capsys):
    landed(spark, ROWS).write.parquet(f"{tmp_path}/landed")
    payloads = spark.read.parquet(f"{tmp_path}/landed")
    for limited in (newer_than_target, lookback_filter):
        assert limited(payloads, payloads.limit(0), "ingestion_timestamp").count() == len(ROWS)
        limited(payloads, payloads, "ingestion_timestamp").explain("formatted")
        assert "PushedFilters: [IsNotNull(ingestion_timestamp), GreaterThan" in capsys.readouterr().out
    assert newer_than_target(payloads, payloads, "ingestion_timestamp").count() == 0
    assert lookback_filter(payloads, payloads, "ingestion_timestamp", 24).count() == 2


def test_failed_batches_leave_the_table_as_if_none_had_failed(spark):
    payloads = landed(spark, ROWS)
    store = recovery.OrderStore(spark, new_run_folder(spark, "orders"))
    recovery.drill(store, payloads, fail_every=2)
    want = sorted(order_cdc.rebuild_from(order_documents(payloads)).collect())
    assert sorted(store.orders().collect()) == want and len(want) == 4
    ledger = {r.batch_day.day - 1: tuple(r)[1:] for r in store.batches().collect()}
    # Days 2, 4, 6 and 8 fail first. The record of order 2 that comes back late was loaded before the one it ties with.
    assert ledger == {1: ("COMPLETED", 1, 1, 0), 2: ("REPLAYED", 1, 0, 1), 3: ("COMPLETED", 2, 1, 0), 4: ("REPLAYED", 1, 0, 1),
                      5: ("COMPLETED", 2, 2, 0), 6: ("REPLAYED", 1, 0, 0), 7: ("COMPLETED", 1, 0, 0), 8: ("REPLAYED", 1, 0, 1)}
    events = store.read("ledger", recovery.LEDGER)
    assert {r.batch_day.day - 1 for r in events.filter("status = 'FAILED' AND error IS NOT NULL").collect()} == {2, 4, 6, 8}
    assert store.read("recovery_log", recovery.REPLAYS).count() == 4
    assert spark.read.parquet(f"{store.root}/quarantine").count() == 2

    recovery.drill(store, payloads, fail_every=2)  # all batches once more
    assert sorted(store.orders().collect()) == want
    assert {(r.rows_inserted, r.rows_updated) for r in store.batches().collect()} == {(0, 0)}


def test_a_failed_batch_changes_nothing_until_it_is_replayed(spark):
    store = recovery.OrderStore(spark, new_run_folder(spark, "orders"))
    records = order_cdc.merge_records(order_documents(landed(spark, ROWS[:1]))).withColumn("batch_day", F.to_date("ingestion_timestamp"))
    batch = records.select("batch_day", F.lit(1).cast("bigint").alias("rows_extracted"), F.lit("disk full").alias("error"))
    recovery.commit_batches(store, records, batch)
    assert store.orders().count() == 0 and [r.status for r in store.batches().collect()] == ["FAILED"]
    recovery.commit_batches(store, records, recovery.failed_batches(store), replay=True)
    assert store.orders().count() == 1 and [r.status for r in store.batches().collect()] == ["REPLAYED"]
    assert recovery.failed_batches(store).count() == 0


def test_sales_runs_equal_a_full_build(spark):
    orders = [payload(1, "open", 1, 1, customer=7), payload(2, "open", 1, 1, customer=8), payload(1, "open", 3, 5, total=50, customer=8), payload(3, "open", 5, 6, customer=9),
              payload(4, "open", 1, 9, customer=None), payload(2, "open", 0, 9, row=4, total=3, customer=8)]
    profiles = [(7, "2025-09-01 01:00:00"), (8, "2025-09-04 01:00:00"), (8, "2025-09-09 01:00:00")]  # customer 8 comes late, 9 never
    feed = spark.createDataFrame(profiles, "customer_id long, loaded string").withColumn("ingestion_timestamp", F.to_timestamp("loaded"))
    payloads = landed(spark, orders)
    want = sorted(marts.fact_sales_from(stage_orders_from(order_documents(payloads)), feed).collect())
    for ends in ([], [2, 3, 4, 5, 6, 7, 10], [7, 8, 4]):
        path = new_run_folder(spark, "sales")
        for end in ends:
            sales_runs.add_new_sales(payloads, feed, path, dt.datetime(2025, 9, 1) + dt.timedelta(days=end))
        sales_runs.add_new_sales(payloads, feed, path)
        assert sorted(sales_runs.sales(sales_runs.stored_sales(spark, path)).collect()) == want
    assert len(want) == 4


def test_reload_takes_only_lines_that_were_not_loaded(spark, tmp_path):
    lines = [payload(1, "open", 1, 1), payload(1, "open", 1, 1, row=2), ('{"order_id": 1, "cut', "f1", 3, "2025-09-04 03:00:00"),
             ("{}", "f1", 2, "2025-09-04 03:00:00"), ("{}", "f1", 4, "2025-09-04 03:00:00"), ("{}", "other", 1, "2025-09-04 03:00:00")]
    landed(spark, lines).write.parquet(f"{tmp_path}/order_payloads.parquet")
    loads = [("orders_json", "f1", "LOAD_FAILED", "2025-09-02 04:00:00"), ("orders_json", "not landed", "LOAD_FAILED", "2025-10-02 04:00:00"),
             ("orders_json", "other", "PARTIALLY_LOADED", "2025-09-01 03:59:59"), ("moves", "other", "LOAD_FAILED", "2025-09-02 03:00:00")]
    history = spark.createDataFrame(loads, "pipe_name string, file_name string, status string, at string")
    history.withColumn("last_load_time", F.to_timestamp("at")).write.parquet(f"{tmp_path}/file_loads.parquet")
    assert [tuple(r) for r in ingest.reload_failed_files(spark, str(tmp_path)).collect()] == [("f1", 4, "{}")]
    assert ingest.last_failure(history.withColumn("last_load_time", F.to_timestamp("at")).limit(0), landed(spark, lines)) is None


def test_late_profiles_cut_only_the_version_they_fall_into(spark):
    rows = [(1, "Ann", 1, 1), (1, "Ann", 1, 1), (1, "Anna", 9, 9), (2, "Bo", 2, 2), (1, "Annie", 5, 11), (1, "Anna", 12, 12), (2, "Bob", 1, 12)]
    at = lambda day: str(dt.datetime(2025, 9, 1) + dt.timedelta(days=day))
    text = [(c, name, "x", None, at(updated), at(loaded)) for c, name, updated, loaded in rows]
    feed = spark.createDataFrame(text, "customer_id long, first_name string, last_name string, email string, u string, l string").select(
        "customer_id", "first_name", "last_name", "email", F.to_timestamp("u").alias("updated_at"), F.to_timestamp("l").alias("ingestion_timestamp"))
    for ends in ([], [2, 3, 10, 12, 13], [10]):
        changed, updated = new_run_folder(spark, "changes"), new_run_folder(spark, "updates")
        for end in [*ends, None, None]:  # the last run finds nothing new
            before = end and dt.datetime(2025, 9, 1) + dt.timedelta(days=end)
            customer_runs.add_changes(feed, changed, customers.daily_changes, before)
            customer_runs.add_updates(feed, updated, before)
        history = customer_runs.changes(lasting_table(spark, changed, customer_runs.CHANGES))
        got = sorted((r.customer_id, r.first_name, r.valid_from.day - 1, r.is_current) for r in history.collect())
        assert got == [(1, "Ann", 1, False), (1, "Anna", 9, True), (2, "Bo", 2, True)]  # older or unchanged profiles open nothing
        versions = snapshot_by_timestamp(lasting_table(spark, updated, feed.schema), "customer_id", "updated_at")
        spans = sorted((r.customer_id, r.first_name, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1) for r in versions.collect())
        assert spans == [(1, "Ann", 1, 5), (1, "Anna", 9, 12), (1, "Anna", 12, None), (1, "Annie", 5, 9), (2, "Bo", 2, None), (2, "Bob", 1, 2)]


def test_second_runs_add_nothing(spark, tmp_path):
    data = os.path.join(data_root(), "odd")
    alerts, ghosts, metrics, trail, replays = (f"{tmp_path}/{name}" for name in ("alerts", "ghosts", "metrics", "trail", "replays"))
    assert operations.sla_alerts(spark, data, raised=alerts).count() > 0
    assert operations.sla_alerts(spark, data, raised=alerts).count() == 0
    assert [r.pipeline_id for r in operations.ghost_alerts(spark, data, limit=0, raised=ghosts).collect()] == ["dim_customer"]
    assert operations.ghost_alerts(spark, data, limit=0, raised=ghosts).count() == 0
    once = sorted(operations.daily_batch_rollup(spark, data, metrics=metrics).collect())
    assert once and sorted(operations.daily_batch_rollup(spark, data, metrics=metrics).collect()) == once
    assert len(operations.daily_batch_rollup(spark, data, operations.AS_OF - dt.timedelta(days=1), metrics).collect()) > len(once)
    changes = sorted(reference.customer_segment_trail(spark, data, trail=trail).collect())
    assert changes and sorted(reference.customer_segment_trail(spark, data, trail=trail).collect()) == changes
    assert order_cdc.replay_failed_batches(spark, data, replays).count() > 0
    assert order_cdc.replay_failed_batches(spark, data, replays).count() == 0
