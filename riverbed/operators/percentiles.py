"""Exact percentiles of large columns, found by counting instead of sorting."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, column: str, share: str, bins: int = 1000) -> int | None:
    """The smallest value of a whole-number ``column`` that at least ``share`` of its values don't exceed; None without values.

    The range of values is cut into equal bins, whose rows Spark counts where they
    are; the bin that holds the wanted rank is cut again, until it is one value
    wide. So no task holds more than ``bins`` counts, and a range of a billion
    values takes three rounds.
    """
    values = df.select(F.col(column).cast("bigint").alias("v")).filter("v IS NOT NULL")
    low, high, rows = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not rows:
        return None
    rank = max(1, math.ceil(Fraction(share) * rows))
    while low < high:
        width = (high - low) // bins + 1
        inside = values.filter(F.col("v").between(low, high))
        counts = inside.groupBy(F.expr(f"(v - {low}L) div {width}L").alias("bin")).count().orderBy("bin").collect()
        for number, count in counts:
            if rank <= count:
                low, high = low + number * width, min(high, low + (number + 1) * width - 1)
                break
            rank -= count
    return low
