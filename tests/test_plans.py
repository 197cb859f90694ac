"""Physical-plan checks: the shapes that keep the jobs fast at large scale."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riverbed.plans import checks, customers, marts, operations, order_cdc, orders, reference
from riverbed.plans.orders import order_documents
from riverbed.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [orders.stage_orders, marts.customer_value, order_cdc.restore_orders_as_of,
                                   customers.customer_scd2_merge, reference.customer_segment_trail,
                                   checks.quality_scorecard, operations.team_cost, reference.payment_fees])
def test_no_python_evaluation_or_cartesian_product(spark, sf_dir, query):
    plan = plan_of(query(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan


def test_latest_record_is_limited_before_the_shuffle(spark, sf_dir):
    plan = plan_of(orders.stage_orders(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_push_filters_and_prune_columns(spark, sf_dir):
    df = operations.sensitive_access(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    assert "warehouse_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_small_delta_merge_streams_the_target(spark, sf_dir):
    docs = order_documents(read_table(spark, sf_dir, "order_payloads"))
    state = order_cdc.rebuild_from(docs)
    day = order_cdc.merge_records(docs).filter(F.to_date("ingestion_timestamp") == F.lit(dt.date(2025, 12, 1)))
    plan = plan_of(order_cdc.merge_batch(state, day))
    assert "BroadcastHashJoin" in plan and "FullOuter" not in plan
