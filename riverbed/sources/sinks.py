"""Writers: quarantine appends, partition-replacing fact writes and clustered layouts.

Every writer targets a folder under the workspace (``spark.checkpoint.dir``)
or a path the caller passes; none deletes anything it did not create.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit
from riverbed.session import new_run_folder


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a fresh folder of the workspace and return its path."""
    path = new_run_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def quarantine(dirty: DataFrame, path: str, run_id: str, as_of: dt.datetime | None = None) -> int:
    """Append rejected rows stamped with the quarantine time and run id.

    An empty input writes nothing; a failed write raises. Returns the number of
    rows appended (counted on the written files, not by a second pass over the
    input).
    """
    stamped = dirty.withColumns({
        "dlq_timestamp": ts_lit(as_of) if as_of else F.current_timestamp(),
        "run_id": F.lit(run_id)})
    if stamped.isEmpty():
        return 0
    stamped.write.mode("append").parquet(path)
    return stamped.sparkSession.read.parquet(path).filter(F.col("run_id") == run_id).count()


def quarantine_dirty(flagged: DataFrame, name: str, run_id: str = "adhoc") -> None:
    """Write the rows of ``flagged`` that carry a ``dlq_reason`` to the workspace quarantine."""
    spark: SparkSession = flagged.sparkSession
    quarantine(flagged.filter(F.col("dlq_reason").isNotNull()), new_run_folder(spark, f"dlq_{name}"),
               run_id)


def overwrite_partitions(delta: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``delta`` (dynamic partition overwrite).

    Rows of a partition are brought together before they are written; Spark spreads
    a large partition over several tasks and lets one task write several small ones.
    """
    spark = delta.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        delta.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
                    files: int | None = None, max_records_per_file: int = 1_000_000) -> None:
    """Lay rows out so each file covers a narrow range of ``keys``.

    ``partition_by`` columns become folders, so filters on them prune whole
    folders when the query is planned. Inside, rows are range-partitioned on
    the keys (Spark samples the bounds; no rows go to the driver) and sorted,
    so every file's and row group's min/max statistics are tight and the
    Parquet reader skips the rest.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (df.repartitionByRange(n, *[F.col(k) for k in keys])
                .sortWithinPartitions(*keys)
                .write.mode("errorifexists")
                .option("maxRecordsPerFile", max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write a built table to a fresh workspace folder and return it as written.

    ``partition_by`` makes folders (pruned by filters at planning);
    ``cluster_by`` range-sorts rows so file statistics are tight.
    """
    path = new_run_folder(df.sparkSession, name)
    if cluster_by:
        write_clustered(df, path, cluster_by, partition_by=partition_by)
    elif partition_by:
        df.repartition(*partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table folder (created on first use)."""
    df.write.mode("append").parquet(path)
