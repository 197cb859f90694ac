"""Reading the landed Parquet tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame; column pruning and filters reach the scan."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work (such as JSON parsing).

    A landed table that arrives as fewer splits than the cluster has cores
    (one large file, one row group) would otherwise be parsed by a few tasks.
    Large inputs already have many splits, and then this changes nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
