"""Splitting metered credits among users. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbed.operators.usage import credits_by_user

METERED = "warehouse_name string, at string, credits_used_compute decimal(12,6), credits_used_cloud_services decimal(12,6)"
QUERIES = "warehouse_name string, user_name string, at string, total_elapsed_time long"


def test_credits_go_by_time_inside_each_interval(spark):
    at = lambda minute, second=0: str(dt.datetime(2025, 9, 1, 10, minute, second))
    from decimal import Decimal as D
    # Intervals start two minutes past a mark; two clusters share the first one.
    metered = spark.createDataFrame([("a", at(2), D(3), D(1)), ("a", at(2), D(2), D(0)), ("a", at(7), D(4), D(0)), ("a", at(12), D(5), D(0)), ("b", at(2), D(0), D(0))], METERED)
    whole = [("a", "x", at(1), 180_000), ("a", "y", at(4), 240_000), ("a", "z", at(12), 0), ("c", "x", at(2), 9), ("A", "x", at(2), 9)]
    halves = [("a", "x", at(1), 100_000), ("a", "x", at(2, 40), 80_000), *whole[1:]]
    time = lambda df: df.withColumn("start_time", F.to_timestamp("at"))
    for queries in (whole, halves):
        got = {(r.warehouse_name, r.user_name): round(r.credits, 9) for r in credits_by_user(time(metered), time(spark.createDataFrame(queries, QUERIES))).collect()}
        # First interval: x runs for 2 minutes and y for 3; second: y alone; third: idle.
        assert got == {("a", "x"): 2.4, ("a", "y"): 7.6, ("a", None): 5.0, ("b", None): 0.0}
