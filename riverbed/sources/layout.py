"""A layout in which filters on any of several columns skip most files.

Each column's range is cut into slices, and rows are sorted along a curve that visits
the cells between the slices one after another, near cells soon after each other
(the slice numbers' binary digits take turns). So every file covers a small part of
each column's range, and Parquet's statistics tell readers which files to skip.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into two to this power slices.
DIGITS = 6

#: Rows that one task sorts, by their size in memory; repeated texts take a tenth of that in a file, or less.
SORTED_BYTES = 512 << 20


def slice_starts(df: DataFrame, column: str) -> list:
    """The least value of each slice but the first; slices hold about equally many distinct values."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct().repartitionByRange(2**DIGITS, column)
    starts = values.select(column, F.spark_partition_id().alias("slice")).groupBy("slice").agg(F.min(column).alias("start"))
    return sorted(r.start for r in starts.collect())[1:]


def slice_number(column: str, starts: Sequence, first: int = 0) -> Column:
    """The slice that a value falls in, found by halving; nulls go to the last."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return F.when(F.col(column) < F.lit(starts[middle]), slice_number(column, starts[:middle], first)) \
        .otherwise(slice_number(column, starts[middle + 1:], first + middle + 1))


def curve_position(slices: Sequence[str]) -> Column:
    """Where a cell stands on the curve: the digits of its slice numbers in turn, highest first.

    They are read as a reflected binary number, so that from one cell to the next
    only one digit of one column changes, and a file that holds both stays narrow.
    """
    position, digit_before = F.lit(0).cast("bigint"), F.lit(0)
    for digit in range(DIGITS - 1, -1, -1):
        for name in slices:
            digit_before = digit_before.bitwiseXOR(F.shiftright(name, digit).bitwiseAND(F.lit(1)))
            position = position * 2 + digit_before
    return position


def stored_bytes(stored: DataFrame) -> int:
    """Size of the files behind a table that was read from files."""
    files = stored.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def row_bytes(df: DataFrame) -> int:
    """About the size of all rows in memory: some bytes for each value, and the texts."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    return df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns)).cast("bigint")))).first()[0] or 0


def write_along_curve(stored: DataFrame, path: str, columns: Sequence[str], file_bytes: int = 256 << 20, sorted_bytes: int = SORTED_BYTES) -> None:
    """Write a table that was read from files to the new folder ``path``, in files of about ``file_bytes``.

    Files are smaller where their rows would take more than ``sorted_bytes`` in memory, as one task sorts each.
    A cell with very many rows is spread over several files, sorted by the columns.
    """
    slices = {f"_slice_{i}": slice_number(c, slice_starts(stored, c)) for i, c in enumerate(columns)}
    placed = stored.withColumns(slices).withColumn("_position", curve_position(list(slices))).drop(*slices)
    files = max(1, math.ceil(stored_bytes(stored) / file_bytes), math.ceil(row_bytes(stored) / sorted_bytes))
    rows = placed.repartitionByRange(files, "_position", *columns).sortWithinPartitions("_position", *columns)
    rows.drop("_position").write.mode("errorifexists").parquet(path)
