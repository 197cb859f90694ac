"""End-to-end properties over the sf0.01 tables and small made-up files.

Made-up rows and files here are built by the tests themselves.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riverbed.plans import customers, lineage, order_cdc, recovery
from riverbed.plans.orders import order_documents
from riverbed.sources.tables import read_table


def test_merge_tables_are_well_formed(spark, sf_dir):
    history = customers.customer_scd2_merge(spark, sf_dir)
    assert customers.duplicate_current_versions_from(history).count() == 0
    assert customers.overlapping_versions_from(history).count() == 0
    dim = customers.late_arriving_customers(spark, sf_dir)
    named = order_cdc.merge_records(order_documents(read_table(spark, sf_dir, "order_payloads"))) \
        .select("customer_id").filter("customer_id IS NOT NULL").distinct()
    current = dim.filter("is_current").groupBy("customer_id").count()
    assert named.join(current, "customer_id", "left").filter("count IS NULL OR count <> 1").count() == 0


def test_restore_equals_rebuild_of_loaded_rows(spark, sf_dir):
    assert sorted(recovery.reprocess_from_watermark(spark, sf_dir).collect()) == \
        sorted(order_cdc.rebuild_curated_orders(spark, sf_dir).collect())


def test_replays_are_idempotent(spark, sf_dir):
    docs = order_documents(read_table(spark, sf_dir, "order_payloads"))
    state = order_cdc.rebuild_from(docs.filter(F.col("ingestion_timestamp") < F.to_timestamp(F.lit("2025-10-01"))))
    records = order_cdc.merge_records(docs).filter(F.month("updated_at") == 9)
    once = order_cdc.merge_batch(state, records, update_cols=order_cdc.REPLAY_UPDATES, insert_source="R")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = order_cdc.merge_batch(once, records, update_cols=order_cdc.REPLAY_UPDATES, insert_source="R")
    assert sorted(once.collect()) == sorted(twice.collect())


def _brute_closure(edges, start, depth):
    seen, frontier, out = {start}, {start}, {}
    for d in range(1, depth + 1):
        nxt = {b for a, b in edges if a in frontier} - seen
        for n in nxt:
            out[n] = d
        seen |= nxt
        frontier = nxt
    return out


@pytest.mark.parametrize("depth", [1, 3, 10])
def test_lineage_closure_matches_brute_force_with_cycles(spark, depth):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "d"), ("e", "f")]
    df = spark.createDataFrame(edges, "src string, dst string")
    starts = spark.createDataFrame([(n,) for n in "abcdefx"], "start string")
    got = {(r.start, r.node): r.depth for r in lineage.closure(df, starts, depth).collect()}
    want = {(s, n): d for s in "abcdefx" for n, d in _brute_closure(edges, s, depth).items()}
    assert got == want


def test_approximate_p95_rank_within_one_percent(spark, sf_dir):
    import math

    from riverbed.plans import operations

    log = read_table(spark, sf_dir, "query_log").filter("execution_status = 'SUCCESS'")
    groups = {}
    for r in log.select("warehouse_name", F.to_date("start_time").alias("day"), "total_elapsed_time").collect():
        groups.setdefault((r.warehouse_name, r.day), []).append(r.total_elapsed_time)
    for r in operations.query_latency_p95_approx(spark, sf_dir).collect():
        values = sorted(groups[(r.warehouse_name, r.day)])
        n = len(values)
        assert r.queries == n
        exact_rank = math.ceil(0.95 * n)
        low = sum(v < r.p95_ms for v in values) + 1
        high = sum(v <= r.p95_ms for v in values)
        distance = 0 if low <= exact_rank <= high else min(abs(low - exact_rank), abs(high - exact_rank))
        assert high >= low and distance <= 0.01 * n
