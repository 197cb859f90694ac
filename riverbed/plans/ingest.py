"""Reloading landed order files after failed or partial loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import EPOCH, ts_lit
from riverbed.operators.lookups import checked_broadcast
from riverbed.operators.merges import latest_per_key
from riverbed.sources.sinks import write_table
from riverbed.sources.tables import read_table


def last_failure(loads: DataFrame, lines: DataFrame, pipe: str = "orders_json") -> dt.datetime | None:
    """The time (UTC) just after the latest failed load of ``pipe`` whose file has landed by now; None without one."""
    failed = loads.filter((F.col("pipe_name") == pipe) & (F.col("status") == "LOAD_FAILED"))
    micros = failed.join(lines.select("file_name"), "file_name", "left_semi").agg(F.max(F.unix_micros("last_load_time"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros + 1)


def failed_files(loads: DataFrame, as_of: dt.datetime, pipe: str = "orders_json", hours: int = 24) -> DataFrame:
    """Files with a failed or partial load of ``pipe`` in the ``hours`` before ``as_of``."""
    end = ts_lit(as_of)
    return (loads.filter((F.col("pipe_name") == pipe)
                         & F.col("status").isin("LOAD_FAILED", "PARTIALLY_LOADED")
                         & (F.col("last_load_time") >= end - F.expr(f"INTERVAL {hours} HOURS"))
                         & (F.col("last_load_time") < end))
                 .select("file_name").distinct())


def reload_failed_files(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Reload lines of order files whose load failed or had errors in the 24 hours before ``as_of``.

    ``as_of`` defaults to just after the latest failure of a file that has
    landed; without one nothing is reloaded. Lines already loaded (same file
    and row number, loaded before ``as_of``) are skipped, so a forced reload
    repeats no good row. Lines that still do not parse are quarantined as
    REPLAY_FAILED; the reloaded rows are appended to the raw table.
    """
    loads, lines = read_table(spark, data_dir, "file_loads"), read_table(spark, data_dir, "order_payloads")
    as_of = as_of or last_failure(loads, lines) or EPOCH
    lines = lines.join(checked_broadcast(failed_files(loads, as_of)), "file_name", "left_semi")
    loaded = (lines.filter(F.col("ingestion_timestamp") < ts_lit(as_of))
              .select("file_name", "file_row_number").distinct())
    fresh = lines.join(loaded, ["file_name", "file_row_number"], "left_anti")
    valid = F.try_parse_json("raw_payload").isNotNull()
    write_table(fresh.filter(~valid).withColumn("reason", F.lit("REPLAY_FAILED")), "orders_reload_quarantine")
    good = latest_per_key(fresh.filter(valid), ["file_name", "file_row_number"],
                          [F.col("ingestion_timestamp")])
    out = good.select("file_name", "file_row_number", F.col("raw_payload").alias("payload"))
    return spark.read.parquet(write_table(out, "orders_reloaded"))
