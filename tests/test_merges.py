"""Merge operators on small hand-built rows: golden cases and properties.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbed.functions.keys import hash_diff
from riverbed.operators.merges import (apply_deletes, change_feed, latest_per_key, merge_latest, merge_scd1,
                                       scd2_fold, scd2_merge_batch, snapshot_by_check)
from riverbed.plans.order_cdc import empty_curated, merge_batch

T = dt.datetime


def _orders(spark, rows):
    """Order records: (order_id, status, updated_at, ingestion_timestamp, file_row_number)."""
    return spark.createDataFrame(
        [(o, 7, s, None, False, u, T(2025, 1, 1), i, "f.json", r, None) for o, s, u, i, r in rows],
        "order_id bigint, customer_id bigint, status string, total_amount decimal(38,2), is_deleted boolean, "
        "updated_at timestamp, created_at timestamp, ingestion_timestamp timestamp, file_name string, "
        "file_row_number bigint, element_index int")


def test_newer_then_older_keeps_newer(spark):
    t1, t3 = T(2025, 1, 1), T(2025, 1, 3)
    state = merge_batch(empty_curated(spark), _orders(spark, [(1, "open", t3, T(2025, 1, 4), 1)]))
    after = merge_batch(state, _orders(spark, [(1, "pending", t1, T(2025, 1, 5), 2)]))
    assert [r.status for r in after.collect()] == ["open"]


def test_arrivals_t1_t3_t2_end_on_t3(spark):
    state = empty_curated(spark)
    for day, status in [(1, "a"), (3, "c"), (2, "b")]:
        state = merge_batch(state, _orders(spark, [(1, status, T(2025, 1, day), T(2025, 2, day), day)]))
    row = state.collect()[0]
    assert (row.status, row.source_updated_at) == ("c", T(2025, 1, 3))


def test_equal_update_time_keeps_earliest_load(spark):
    same = T(2025, 1, 1)
    batch = _orders(spark, [(1, "first", same, T(2025, 1, 2), 1), (1, "second", same, T(2025, 1, 3), 2)])
    assert merge_batch(empty_curated(spark), batch).collect()[0].status == "first"
    state = merge_batch(empty_curated(spark), _orders(spark, [(1, "first", same, T(2025, 1, 2), 1)]))
    later = merge_batch(state, _orders(spark, [(1, "second", same, T(2025, 1, 3), 2)]))
    assert later.collect()[0].status == "first"
    repaired = merge_batch(state, _orders(spark, [(1, "second", same, T(2025, 1, 3), 2)]), repair=True)
    assert repaired.collect()[0].status == "second"


def test_rerunning_a_batch_changes_nothing(spark):
    batch = _orders(spark, [(1, "a", T(2025, 1, 1), T(2025, 1, 2), 1), (2, "b", T(2025, 1, 1), T(2025, 1, 2), 2)])
    once = merge_batch(empty_curated(spark), batch)
    twice = merge_batch(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_batch_split_does_not_change_result(spark):
    rows = [(k % 3, f"s{k}", T(2025, 1, 1 + (k * 7) % 5), T(2025, 2, 1 + k), k) for k in range(12)]
    whole = merge_batch(empty_curated(spark), _orders(spark, rows))
    state = empty_curated(spark)
    for chunk in (rows[:4], rows[4:9], rows[9:]):
        state = merge_batch(state, _orders(spark, chunk))
    assert sorted(whole.collect()) == sorted(state.collect())


def test_merge_latest_partial_update_and_insert_values(spark):
    target = spark.createDataFrame([(1, "x", "keep", 5)], "k int, v string, fixed string, ts int")
    changes = spark.createDataFrame([(1, "y", "change", 6), (2, "z", "new", 1)], "k int, v string, fixed string, ts int")
    out = merge_latest(target, changes, "k", "ts", update_cols=["v", "ts"],
                       insert_values={"fixed": F.lit("INSERTED")})
    assert sorted(out.collect()) == [(1, "y", "keep", 6), (2, "z", "INSERTED", 1)]


def test_latest_per_key_orders_left_to_right(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (1, 2, "b"), (2, 1, None)], "k int, t int, e string")
    out = sorted(latest_per_key(df, ["k"], [F.col("t"), F.col("e")]).collect())
    assert out == [(1, 2, "b"), (2, 1, None)]


def _feed(spark, rows):
    """Profile rows: (customer_id, batch_day, updated_at, first_name, email)."""
    df = spark.createDataFrame(rows, "customer_id bigint, batch_day date, updated_at timestamp, "
                                     "first_name string, email string")
    return df.withColumn("last_name", F.lit(None).cast("string")) \
             .withColumn("record_checksum", hash_diff("first_name", "last_name", "email"))


def _fold(spark, rows, initial=None):
    return scd2_fold(_feed(spark, rows), "customer_id", "updated_at", "record_checksum", "batch_day",
                     ["first_name", "last_name", "email"], initial=initial)


def test_changed_email_closes_and_opens(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    out = _fold(spark, [(1, d1, T(2025, 1, 1), "A", "a@x.io"), (1, d2, T(2025, 1, 2), "A", "b@x.io")])
    rows = sorted(out.select("valid_from", "valid_to", "is_current", "email").collect())
    assert rows == [(T(2025, 1, 1), T(2025, 1, 2), False, "a@x.io"), (T(2025, 1, 2), T(9999, 12, 31), True, "b@x.io")]


def test_unchanged_or_older_rows_open_nothing(spark):
    d = [dt.date(2025, 1, i) for i in (1, 2, 3)]
    out = _fold(spark, [(1, d[0], T(2025, 1, 5), "A", "a"), (1, d[1], T(2025, 1, 3), "B", "b"),
                        (1, d[2], T(2025, 1, 6), "A", "a")])
    assert out.count() == 1


def test_delimiter_separates_shifted_text(spark):
    a = spark.range(1).select(hash_diff(F.lit("ab"), F.lit("c")).alias("h")).collect()[0].h
    b = spark.range(1).select(hash_diff(F.lit("a"), F.lit("bc")).alias("h")).collect()[0].h
    assert a != b


def test_ghost_closes_when_profile_arrives(spark):
    ghost = spark.createDataFrame(
        [(1, "UNKNOWN_LATE_ARRIVING", None, None, T(1970, 1, 1))],
        "customer_id bigint, first_name string, last_name string, email string, valid_from timestamp") \
        .withColumn("record_checksum", hash_diff("first_name", "last_name", "email"))
    out = _fold(spark, [(1, dt.date(2025, 1, 2), T(2025, 1, 2, 12, 5), "Real", "r@x.io")], initial=ghost)
    rows = sorted(out.select("is_seed", "valid_to", "is_current").collect())
    assert rows == [(False, T(9999, 12, 31), True), (True, T(2025, 1, 2, 12, 5), False)]


def test_fold_equals_batch_by_batch_merge(spark):
    days = [dt.date(2025, 1, i) for i in range(1, 6)]
    rows = [(1, days[0], T(2025, 1, 1), "A", "a"), (2, days[0], T(2025, 1, 1), "B", "b"),
            (1, days[1], T(2025, 1, 2), "A", "a2"), (2, days[2], T(2024, 12, 1), "B", "old"),
            (1, days[3], T(2025, 1, 4), "A", "a2"), (3, days[4], T(2025, 1, 5), "C", "c"),
            (2, days[4], T(2025, 1, 5), "B", "b3")]
    fold = _fold(spark, rows).select("customer_id", "valid_from", "valid_to", "is_current", "email")
    dim = spark.createDataFrame([], "customer_id bigint, first_name string, last_name string, email string, "
                                    "record_checksum string, surrogate_key string, valid_from timestamp, "
                                    "valid_to timestamp, is_current boolean")
    for day in days:
        batch = _feed(spark, [r for r in rows if r[1] == day]).drop("batch_day")
        dim = scd2_merge_batch(dim, batch, "customer_id", "updated_at", "record_checksum", F.lit("k"))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    batchwise = dim.select("customer_id", "valid_from", "valid_to", "is_current", "email")
    assert sorted(fold.collect()) == sorted(batchwise.collect())


def test_scd1_delete_then_insert_revives(spark):
    feed = spark.createDataFrame(
        [(1, "EUR", 1.1, "INSERT", False), (2, "EUR", None, "DELETE", False), (3, "EUR", 1.2, "INSERT", False),
         (4, "USD", None, "DELETE", False), (5, "GBP", 0.8, "INSERT", False), (6, "GBP", 0.8, "DELETE", True),
         (6, "GBP", 0.9, "INSERT", True), (7, "JPY", 0.1, "INSERT", False), (8, "JPY", None, "DELETE", False)],
        "seq bigint, code string, rate double, action string, is_update boolean") \
        .withColumn("at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))
    out = {r.code: r for r in merge_scd1(None, feed, "code", "rate", "seq", "action", "at").collect()}
    assert set(out) == {"EUR", "GBP", "JPY"}
    assert (out["EUR"].rate, out["EUR"].is_deleted, out["EUR"].last_seq) == (1.2, False, 3)
    assert (out["GBP"].rate, out["GBP"].is_deleted) == (0.9, False)
    assert (out["JPY"].is_deleted, out["JPY"].last_seq) == (True, 8)
    again = merge_scd1(merge_scd1(None, feed, "code", "rate", "seq", "action", "at"), feed,
                       "code", "rate", "seq", "action", "at")
    assert sorted(again.collect()) == sorted(out.values())


def test_change_feed_pairs_updates(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "k int, v string")
    rows = sorted(change_feed(before, after, "k", ["v"]).collect())
    assert rows == [(2, "DELETE", True, "b"), (2, "INSERT", True, "B"), (4, "INSERT", False, "d")]


def test_snapshot_by_check_closes_vanished_and_reopens(spark):
    t = [T(2025, m, 1) for m in (1, 2, 3, 4)]
    rows = [(1, t[0], "x"), (1, t[1], "x"), (1, t[3], "x"), (2, t[0], "y"), (2, t[1], "z")]
    rows += [(3, at, None) for at in t]  # present in every extract, never changing
    ex = spark.createDataFrame(rows, "id int, at timestamp, v string")
    out = sorted(snapshot_by_check(ex, "id", "at", ["v"]).collect())
    assert out == [(1, t[0], t[2], "x"), (1, t[3], None, "x"), (2, t[0], t[1], "y"), (2, t[1], t[2], "z"),
                   (3, t[0], None, None)]


def test_apply_deletes_soft_and_hard(spark):
    dim = spark.createDataFrame(
        [("k1", 1, T(2025, 1, 1), T(2025, 2, 1), False), ("k2", 1, T(2025, 2, 1), T(9999, 12, 31), True),
         ("k3", 2, T(2025, 1, 1), T(9999, 12, 31), True)],
        "surrogate_key string, id int, valid_from timestamp, valid_to timestamp, is_current boolean")
    deletes = spark.createDataFrame([(1, T(2025, 3, 1))], "id int, at timestamp")
    soft = {r.surrogate_key: r for r in apply_deletes(dim, deletes, "id", "at").collect()}
    assert (soft["k2"].valid_to, soft["k2"].is_current, soft["k2"].is_deleted) == (T(2025, 3, 1), False, True)
    assert not soft["k1"].is_deleted and soft["k3"].is_current
    hard = apply_deletes(dim, deletes, "id", "at", hard=True)
    assert [r.surrogate_key for r in hard.collect()] == ["k3"]


def test_broadcast_and_shuffle_merge_paths_agree(spark):
    target = spark.createDataFrame([(k, f"v{k}", k) for k in range(20)], "k int, v string, ts int")
    changes = spark.createDataFrame([(k, f"n{k}", k + (1 if k % 2 else -1)) for k in range(10, 30)],
                                    "k int, v string, ts int")
    small = merge_latest(target, changes, "k", "ts")
    large = merge_latest(target, changes, "k", "ts", broadcast_rows=0)
    assert sorted(small.collect()) == sorted(large.collect())
    assert len(small.collect()) == 30


def test_quarantine_replay_merges_only_valid_fixed_records(spark):
    from riverbed.plans.order_cdc import replay_quarantine_from

    # Made-up quarantined records: one repaired and valid, one repaired but still keyless, one not repaired.
    good = '{"order_id": 5, "customer_id": 7, "status": "open", "total_amount": 1.50, ' \
           '"created_at": "2025-01-01T00:00:00Z", "updated_at": "2025-01-02T00:00:00Z"}'
    keyless = '{"status": "open", "updated_at": "2025-01-02T00:00:00Z"}'
    dlq = spark.createDataFrame(
        [(good, "f", 1, T(2025, 1, 3), "MALFORMED_JSON", True), (keyless, "f", 2, T(2025, 1, 3), "MALFORMED_JSON", True),
         ('{"order_id": 6', "f", 3, T(2025, 1, 3), "MALFORMED_JSON", False)],
        "raw_payload string, file_name string, file_row_number bigint, ingestion_timestamp timestamp, "
        "validation_error string, is_fixed boolean")
    merged, report = replay_quarantine_from(empty_curated(spark), dlq)
    status = {r.file_row_number: (r.replay_status, r.remaining_error) for r in report.collect()}
    assert status == {1: ("REPLAYED", None), 2: ("STILL_QUARANTINED", "MISSING_ORDER_ID"), 3: ("NOT_FIXED", None)}
    assert [(r.order_id, r.status) for r in merged.collect()] == [(5, "open")]
