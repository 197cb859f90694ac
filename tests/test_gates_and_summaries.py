"""Tests during a write, exact percentiles, and customer counts from stored summaries. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riverbed.operators.gates import RowTest
from riverbed.operators.percentiles import exact_percentile
from riverbed.plans import active_customers as active
from riverbed.plans.orders import stage_orders
from tests.conftest import data_root


@pytest.mark.parametrize("values", [[], [None], [7], [None, 3, 3, 3], [-5, 0, 10**12, -(10**9), 4, 4], list(range(1, 101)), [1] * 95 + [9] * 5])
def test_percentile_equals_the_sorted_answer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    known = sorted(v for v in values if v is not None)
    for share in ("0", "0.5", "0.95", "1"):
        want = next((v for v in known if sum(x <= v for x in known) >= float(share) * len(known) - 1e-9), None)
        assert exact_percentile(df, "v", share, bins=3) == want == exact_percentile(df, "v", share)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_customer_counts_are_close_to_exact(spark, tables):
    data = os.path.join(data_root(), tables)
    orders = {(r.store_id, r.created_at_utc.date(), r.customer_id) for r in stage_orders(spark, data).collect() if r.created_at_utc and r.customer_id}
    by_day = {}
    for store, day, customer in orders:
        by_day.setdefault(day, []).append((store, customer))
    got = active.active_customers(spark, data).collect()
    assert len(got) == len({(s, d) for s, d, _ in orders}) == len({(r.store_id, r.day) for r in got})

    def exact(day, length, store=None, everywhere=False):
        days = (day - dt.timedelta(days=i) for i in range(length))
        return len({c for d in days for s, c in by_day.get(d, ()) if everywhere or s == store})

    for column, length, everywhere in [("customers_1d", 1, False), ("customers_7d", 7, False), ("customers_28d", 28, False), ("all_stores_28d", 28, True)]:
        wanted = {}
        close = 0
        for r in got:
            key = (None if everywhere else r.store_id, r.day)
            if key not in wanted:
                wanted[key] = exact(r.day, length, r.store_id, everywhere)
            close += abs(r[column] - wanted[key]) <= max(1, 0.05 * wanted[key])
        assert close >= 0.99 * len(got), column


def test_renewed_days_replace_only_themselves(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 9, n, 12)
    schema = "order_id string, store_id string, customer_id string, created_at_utc timestamp"
    first = [("1", "a", "x", day(1)), ("2", "a", "y", day(1)), ("3", None, "x", day(2)), ("4", "a", "z", day(3)), ("5", "a", None, day(3)), ("6", "b", "z", None)]
    later = [("1", "b", "w", day(1)), ("2", "a", "y", day(1)), ("3", None, "x", day(2)), ("4", "a", "z", day(2))]  # order 4 has left day 3
    path = f"{tmp_path}/summaries"
    active.store_summaries(spark.createDataFrame(first, schema), path)
    files = set(spark.read.parquet(path).inputFiles())
    stored = active.read_summaries(spark, path)
    assert active.customers_between(stored, dt.date(2025, 9, 1), dt.date(2025, 9, 3)) == 3
    assert active.customers_between(stored, dt.date(2025, 9, 1), dt.date(2025, 9, 3), ["b"]) == 0
    renewed = spark.createDataFrame([(dt.date(2025, 9, 1),), (dt.date(2025, 9, 3),)], "day date")
    active.store_summaries(spark.createDataFrame(later, schema), path, renewed)
    kept = files & set(spark.read.parquet(path).inputFiles())
    assert kept and all("day=2025-09-02" in f for f in kept)
    rows = {(r.store_id, r.day.day): r.customers_1d for r in active.trailing_customers(active.read_summaries(spark, path)).collect()}
    assert rows == {("a", 1): 1, ("b", 1): 1, (None, 2): 1}


def test_days_to_renew_hold_old_and_new_days_of_changed_orders(spark):
    at = lambda n: dt.datetime(2025, 9, n)
    rows = [(1, at(1), at(2)), (1, at(3), at(9)), (2, at(4), at(2)), (None, at(5), at(9)), (3, None, at(9))]
    docs = spark.createDataFrame(rows, "order_id long, created_at timestamp, ingestion_timestamp timestamp")
    assert sorted(r.day.day for r in active.days_to_renew(docs, at(5)).collect()) == [1, 3]
