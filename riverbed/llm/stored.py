"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it from there.

    What follows starts from files that every executor can read, so neither a
    second use nor a lost executor repeats the work that made them.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand texts to Python workers in batches of at most ``rows``, so that a few of them are in memory at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
