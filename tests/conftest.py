"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import decimal
import datetime as dt
import os
import tempfile

import pytest

from riverbed.session import build_session

TABLES = ["order_payloads", "customer_feed", "charges", "stock_levels", "stock_moves", "fx_feed",
          "locations", "payment_methods", "batch_runs", "file_loads", "query_log", "alerts",
          "quarantined_orders", "lineage_edges", "warehouse_usage", "account_usage"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riverbed-test-")
    session = build_session("riverbed-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False):
    """The DataFrame equals the DuckDB result of ``sql`` over the same tables, row for row."""
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
        for a, b in zip(g, w):
            assert a == b, f"first difference: {a} != {b}"
