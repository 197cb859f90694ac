"""Row tests that run while a table is written, and the decision whether a build may be published.

The tests are counted on the rows as they pass to the writer, so they cost no
second scan. They see only single rows; tests over many rows (unique keys, links
between tables) run on the written table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowTest:
    """Rows for which the SQL condition ``fails`` is true fail; severity is ``error`` or ``warn``."""

    name: str
    fails: str
    severity: str = "error"


class BuildStopped(RuntimeError):
    """An error-level test failed, so nothing that depends on the build may run."""


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status`` to rows of ``severity`` and ``failures``."""
    return results.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise(F.upper("severity")))


def write_tested(df: DataFrame, path: str, tests: Sequence[RowTest] = ()) -> tuple[int, DataFrame]:
    """Write ``df`` to the new folder ``path``; return how many rows it has and the result of each test."""
    seen = Observation()
    counts = [F.count_if(F.coalesce(F.expr(t.fails), F.lit(False))).alias(f"test_{i}") for i, t in enumerate(tests)]
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.mode("errorifexists").parquet(path)
    found = seen.get
    rows = [(t.name, t.severity, found[f"test_{i}"]) for i, t in enumerate(tests)]
    return found["rows"], with_status(df.sparkSession.createDataFrame(rows, "test_name string, severity string, failures bigint"))


def overall_status(results: DataFrame) -> str:
    """ERROR if any test has failed as an error, else WARN if any has warned, else PASS."""
    found = {r.status for r in results.select("status").distinct().collect()}
    return next((s for s in ("ERROR", "WARN") if s in found), "PASS")


def stop_on_errors(results: DataFrame) -> None:
    """Raise :class:`BuildStopped`, naming the tests, if any has failed as an error."""
    failed = [f"{r.test_name} ({r.failures})" for r in results.filter("status = 'ERROR'").collect()]
    if failed:
        raise BuildStopped("failed tests: " + ", ".join(sorted(failed)))
