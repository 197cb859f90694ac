"""Checks that find nothing in correct tables, on rows that are wrong on purpose. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from riverbed.plans.customers import duplicate_current_versions_from, overlapping_versions_from
from riverbed.plans.marts import reconcile_revenue_from

at = lambda day: dt.datetime(2025, 9, day)


def test_broken_histories_are_found(spark):
    rows = [(1, "a", at(1), at(5), False), (1, "b", at(4), at(9), True), (1, "c", at(9), at(20), True),  # b starts inside a; two current versions
            (2, "d", at(1), at(3), False), (2, "e", at(3), at(20), True), (3, "f", at(1), at(2), False)]  # these are right
    history = spark.createDataFrame(rows, "customer_id long, surrogate_key string, valid_from timestamp, valid_to timestamp, is_current boolean")
    assert [tuple(r) for r in duplicate_current_versions_from(history).collect()] == [(1, 2)]
    (pair,) = overlapping_versions_from(history).collect()
    assert {"a", "b"} <= set(pair)


def test_days_with_lost_or_added_revenue_are_found(spark):
    staged = spark.createDataFrame([(at(1), D(10)), (at(1), D(5)), (at(2), D(7)), (at(3), D("1.00")), (at(4), None)], "created_at_utc timestamp, total_price_usd decimal(10,2)")
    sales = [(20250901, D(9), D(1)), (20250901, D(4), D(1)), (20250903, D("0.99"), D(0)), (20250905, D(2), D(1))]
    facts = spark.createDataFrame(sales, "date_sk int, net_revenue decimal(11,2), tax_amount decimal(10,2)")
    found = {r.day.day: r.difference for r in reconcile_revenue_from(staged, facts).collect()}
    assert found == {2: D(7), 5: D(-3)}  # a cent on day 3 is within the tolerance
