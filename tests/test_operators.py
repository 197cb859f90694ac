"""Lookup, quality, payload, governance and usage operators on small hand-built rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from riverbed.functions.text import EMAIL_PATTERN
from riverbed.operators import quality as q
from riverbed.operators.governance import filter_by_entitlement, mask_table, publish_columns
from riverbed.operators.lookups import (LookupTooLargeError, OverlappingVersionsError, apply_fallback,
                                        lookup_small, resolve_dimension, resolve_hierarchy, resolve_surrogate_key, temporal_join)
from riverbed.operators.payloads import (contract_violations, extract_versioned, flatten_array, json_family,
                                         split_documents)
from riverbed.operators.usage import budget_usage, compute_utilization, failed_logins, storage_breakdown

T = dt.datetime


def _versions(spark, rows):
    return spark.createDataFrame(rows, "k int, effective_date timestamp, expiry_date timestamp, attr string")


def test_temporal_join_bounds_and_open_end(spark):
    ref = _versions(spark, [(1, T(2025, 1, 1), T(2025, 2, 1), "jan"), (1, T(2025, 2, 1), None, "feb+")])
    facts = spark.createDataFrame([(1, 1, T(2025, 1, 1)), (2, 1, T(2025, 2, 1)), (3, 1, T(2024, 12, 31)),
                                   (4, None, T(2025, 1, 5)), (5, 2, T(2025, 1, 5))], "id int, fk int, t timestamp")
    out = dict((r.id, r.attr) for r in temporal_join(facts, ref, F.col("fk"), "k", "t", fact_id="id").collect())
    assert out == {1: "jan", 2: "feb+", 3: None, 4: None, 5: None}


def test_as_of_join_equals_comparing_all_pairs(spark):
    r = random.Random(1)
    at = lambda hours: T(2025, 1, 1) + dt.timedelta(hours=hours)
    starts = {k: sorted(r.sample(range(2000), n)) for k, n in ((1, 40), (2, 1), (3, 5))}
    ends = {(k, a): b if r.random() < 0.7 else a + (b - a) // 2 for k, s in starts.items() for a, b in zip(s, [*s[1:], 2500])}  # some leave a gap
    ref = _versions(spark, [(k, at(a), None if b == 2500 else at(b), f"{k} {a}") for (k, a), b in ends.items()])
    rows = [(i, r.choice([1, 1, 1, 2, 3, 4, None]), r.choice([r.randrange(2600), *starts[1]])) for i in range(500)]
    facts = spark.createDataFrame([(i, k, at(t)) for i, k, t in rows] + [(500, 1, None)], "id int, fk int, t timestamp")
    want = {i: next((f"{k} {a}" for (v, a), b in ends.items() if v == k and a <= t and (t < b or b == 2500)), None) for i, k, t in rows} | {500: None}
    out = resolve_dimension(facts, ref, F.col("fk"), "k", "t", "effective_date", "expiry_date").collect()
    assert len(out) == 501 and {x.id: x.attr for x in out} == want


def test_temporal_join_refuses_overlaps(spark):
    ref = _versions(spark, [(1, T(2025, 1, 1), T(2025, 3, 1), "a"), (1, T(2025, 2, 1), None, "b")])
    facts = spark.createDataFrame([(1, 1, T(2025, 2, 15))], "id int, fk int, t timestamp")
    with pytest.raises(OverlappingVersionsError):
        temporal_join(facts, ref, F.col("fk"), "k", "t", fact_id="id")


def test_surrogate_key_miss_gets_default_and_warning(spark):
    dim = spark.createDataFrame([(1, "sk1", T(2025, 1, 1), None)], "k int, sk string, vf timestamp, vt timestamp")
    facts = spark.createDataFrame([(1, 1, T(2025, 1, 2)), (2, 9, T(2025, 1, 2))], "id int, fk int, t timestamp")
    out = sorted(resolve_surrogate_key(facts, dim, F.col("fk"), "fk", "k", "sk", "t", "vf", "vt")
                 .select("id", "sk", "sk_warning").collect())
    assert out == [(1, "sk1", None), (2, "-1", "MISSING_SURROGATE_KEY_fk")]


def test_lookup_small_refuses_large_tables_and_warns_only_on_misses(spark):
    ref = spark.createDataFrame([(i, f"n{i}") for i in range(10)], "code int, name string")
    df = spark.createDataFrame([("1",), ("11",), (None,)], "code string")
    with pytest.raises(LookupTooLargeError):
        lookup_small(df, ref, "code", "code", "name", "name", max_rows=5)
    out = apply_fallback(lookup_small(df, ref, "code", "code", "name", "name"), "name", "UNMAPPED")
    assert sorted(out.collect(), key=str) == sorted([("1", "n1", None), ("11", "UNMAPPED", "MISSING_LOOKUP_NAME"),
                                                     (None, "UNMAPPED", "MISSING_LOOKUP_NAME")], key=str)
    real_default = spark.createDataFrame([("UNMAPPED",)], "name string")
    assert apply_fallback(real_default, "name", "UNMAPPED").collect()[0].name_warning is None


def test_hierarchy_orphans(spark):
    df = spark.createDataFrame([("a > b",), ("c",)], "cat string")
    h = spark.createDataFrame([("a > b", "a")], "cat string, parent string")
    out = resolve_hierarchy(df, h, "cat", "parent").select("cat", "parent", "parent_warning")
    assert sorted(out.collect()) == [
        ("a > b", "a", None), ("c", "UNMAPPED_PARENT", "ORPHANED_CHILD_NODE")]


def test_rules_null_fails_and_split_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (None, 7), (4, 200)], "a int, b int")
    rules = [q.not_null_rule("a"), q.in_range_rule("b", 0, 100), q.in_domain_rule("a", [1, 2], critical=False)]
    clean, dirty = q.split_by_rules(df, rules)
    assert clean.count() + dirty.count() == df.count()
    assert [r.a for r in clean.collect()] == [1]
    counts = {r.rule_name: (r.passed, r.failed) for r in q.rule_failure_counts(df, rules).collect()}
    assert counts == {"a_NOT_NULL": (3, 1), "b_IN_RANGE": (2, 2), "a_IN_DOMAIN": (2, 2)}
    assert q.split_by_rules(df, [])[1].count() == 0


def test_email_pattern_rejects_trailing_newline_and_spaces(spark):
    df = spark.createDataFrame([("a@b.io",), ("a@b.io\n",), (" a@b.io",), ("a at b.io",)], "email string")
    assert [r.email for r in df.filter(F.col("email").rlike(EMAIL_PATTERN)).collect()] == ["a@b.io"]


def test_null_completeness_rounds_half_up(spark):
    df = spark.createDataFrame([(None,)] + [("x",)] * 7, "c string")
    row = q.null_completeness(df, ["c"], limit=1.0).collect()[0]
    assert (row.rows, row.nulls, str(row.null_percent), row.status) == (8, 1, "12.50", "FAIL")


def test_split_documents_arrays_and_malformed(spark):
    df = spark.createDataFrame([('{"a":1}',), ('[{"a":2},{"a":3}]',), ('[]',), ('{"a":',)], "t string")
    rows = split_documents(df, "t").select("t", "is_valid_json", "element_index").collect()
    assert sorted(rows, key=str) == sorted([('{"a":1}', True, None), ('[{"a":2},{"a":3}]', True, 0),
                                            ('[{"a":2},{"a":3}]', True, 1), ('{"a":', False, None)], key=str)


def test_json_families(spark):
    df = spark.createDataFrame([('{"i":1,"d":1.50,"z":100.00,"s":"x","b":true,"n":null,"o":{},"a":[]}',)], "t string")
    doc = df.select(F.parse_json("t").alias("v"))
    fams = doc.select(*[json_family(F.try_variant_get("v", f"$.{k}", "variant")).alias(k)
                        for k in "idzsbnoa"]).collect()[0].asDict()
    assert fams == {"i": "integer", "d": "number", "z": "number", "s": "string", "b": "boolean",
                    "n": "null", "o": "object", "a": "array"}


def test_contract_violations_case_insensitive_and_strict(spark):
    df = spark.createDataFrame([('{"ID":1,"name":"x"}',), ('{"id":"1"}',), ('{"id":null,"extra":1}',)], "t string")
    docs = split_documents(df, "t", keep_invalid=False)
    out = {r.field: (r.missing, r.wrong_type, r.status)
           for r in contract_violations(docs, "doc", {"id": ["integer"], "name": ["string"]}, strict=True).collect()}
    assert out == {"id": (0, 1, "FAIL"), "name": (2, 0, "FAIL"), "extra": (0, 1, "FAIL")}


def test_extract_versioned_and_flatten_outer(spark):
    df = spark.createDataFrame([('{"v":1,"c":5,"l":[{"x":1},{"x":2}]}',), ('{"v":2,"cust":{"id":"7"},"l":[]}',)],
                               "t string")
    docs = split_documents(df, "t", keep_invalid=False).withColumn("v", F.try_variant_get("doc", "$.v", "int"))
    out = extract_versioned(docs, "doc", F.col("v"), {"c": ("c", "bigint")}, {2: {"c": ("cust.id", "bigint")}})
    assert sorted(r.c for r in out.collect()) == [5, 7]
    flat = flatten_array(docs, "doc", "l", outer=True)
    assert flat.count() == 3


def test_mask_and_entitlements(spark):
    df = spark.createDataFrame([("a@b.io", "555-1234", "4111111111111111", "EU"), (None, "12", None, None)],
                               "email string, phone string, card string, region string")
    tags = {"email": "email_hash", "phone": "phone", "card": "card"}
    masked = mask_table(df, tags, "ANALYST").collect()
    assert masked[0].phone == "***-***-1234" and masked[0].card == "XXXX-XXXX-XXXX-1111"
    assert len(masked[0].email) == 64 and masked[1].email is None and masked[1].phone == "***-***-12"
    assert mask_table(df, tags, "DATA_STEWARD").collect() == df.collect()
    grants = spark.createDataFrame([("R", "EU"), ("R", "EU"), ("G", "ALL")], "role_name string, region_name string")
    assert filter_by_entitlement(df, "region", grants, "R").count() == 1
    assert filter_by_entitlement(df, "region", grants, "G").count() == 2
    published = publish_columns(df, ["EMAIL"], "run-1", None, T(2026, 1, 1))
    assert "email" not in published.columns and published.collect()[0].revision == "UNKNOWN_COMMIT"


def test_usage_reports(spark):
    logins = spark.createDataFrame([(T(2025, 1, 1, 11, 30), "NO")] * 21 + [(T(2025, 1, 1, 9), "NO")],
                                   "event_timestamp timestamp, is_success string")
    assert failed_logins(logins, T(2025, 1, 1, 12)).collect()[0].status == "UNHEALTHY"
    load = spark.createDataFrame([("W", T(2025, 1, 1, 11, 30), 2.0, 6.0), ("W", T(2024, 12, 31), 1.0, 0.0)],
                                 "warehouse_name string, start_time timestamp, avg_running double, avg_queued_load double")
    assert compute_utilization(load, T(2025, 1, 1, 12)).collect()[0].is_saturated
    storage = spark.createDataFrame([("DB", 1024 ** 4, 0, 1024 ** 4 // 2)],
                                    "table_catalog string, active_bytes long, time_travel_bytes long, failsafe_bytes long")
    assert storage_breakdown(storage).collect()[0].total_tb == 1.5
    budgets = spark.createDataFrame([("a", 100.0, 95.0), ("b", 0.0, 5.0)], "name string, credit_quota double, used_credits double")
    out = {r.name: (r.percent_used, r.status) for r in budget_usage(budgets).collect()}
    assert out == {"a": (95.0, "WARNING"), "b": (None, "HEALTHY")}


def test_payload_json_round_trip(spark):
    text = '{"b":1,"a":[1,2],"c":{"d":"é"}}'
    df = spark.createDataFrame([(f"[{text},{text}]",)], "t string")
    docs = split_documents(df, "t").select(F.to_json("doc").alias("j")).collect()
    assert [json.loads(r.j) for r in docs] == [json.loads(text)] * 2


def test_incremental_filters_and_business_keys(spark):
    from riverbed.operators.merges import lookback_filter, newer_than_target
    from riverbed.operators.lookups import resolve_business_key

    src = spark.createDataFrame([(1, T(2025, 1, 1)), (2, T(2025, 1, 3)), (3, T(2025, 1, 5))], "id int, ts timestamp")
    tgt = spark.createDataFrame([(9, T(2025, 1, 3))], "id int, ts timestamp")
    empty = spark.createDataFrame([], "id int, ts timestamp")
    assert [r.id for r in newer_than_target(src, tgt, "ts").collect()] == [3]
    assert newer_than_target(src, empty, "ts").count() == 3
    assert sorted(r.id for r in lookback_filter(src, tgt, "ts", hours=24).collect()) == [2, 3]
    assert lookback_filter(src, empty, "ts").count() == 3
    ref = spark.createDataFrame([(1, "CA", T(2025, 1, 1), None), (2, None, T(2025, 1, 1), None)],
                                "k int, name string, vf timestamp, vt timestamp")
    facts = spark.createDataFrame([(1, 1, T(2025, 2, 1)), (2, 2, T(2025, 2, 1)), (3, 5, T(2025, 2, 1))],
                                  "id int, fk int, t timestamp")
    out = sorted(resolve_business_key(facts, ref, F.col("fk"), "fk", "k", "name", "t", "vf", "vt")
                 .select("id", "name", "name_warning").collect())
    assert out == [(1, "CA", None), (2, "UNMAPPED", "MISSING_BUSINESS_KEY_fk"), (3, "UNMAPPED", "MISSING_BUSINESS_KEY_fk")]


def test_recovery_refuses_unknown_pipeline(spark):
    from riverbed.plans.order_cdc import RecoveryRefused, check_recoverable

    ledger = spark.createDataFrame([("p", "FAILED", None)], "pipeline_id string, status string, high_watermark timestamp")
    with pytest.raises(RecoveryRefused):
        check_recoverable(ledger, "missing")
    with pytest.raises(RecoveryRefused):
        check_recoverable(ledger, "p")
