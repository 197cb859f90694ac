"""Tables that last between runs.

A run only ever appends what it has found out. Readers fold the rows of one key
into the current one, by a rule that gives the same row whatever the order of
runs and however often one is repeated: the earliest time, or the winner of a
strict order. So a run that was lost half-way is simply started again, late and
replayed runs need no special care, and nothing that is stored is ever rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riverbed.operators.merges import incremental_append
from riverbed.sources.sinks import publish


def lasting_table(spark: SparkSession, path: str, schema: str | StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """What earlier runs have appended under ``path``; an empty table on the first run."""
    names = schema if isinstance(schema, str) else ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    empty = spark.range(0).selectExpr(f"from_json('', '{names}') AS row").select("row.*")
    empty.write.mode("ignore").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_missing(rows: DataFrame, path: str, keys: Sequence[str], name: str) -> DataFrame:
    """Append the rows whose ``keys`` the table under ``path`` lacks, and return just those; a second run finds none.

    They are written under ``name`` first, so that they stay what they were when the table has them.
    """
    stored = lasting_table(rows.sparkSession, path, rows.schema)
    new = publish(incremental_append(stored, rows, keys), name)
    new.write.mode("append").parquet(path)
    return new
