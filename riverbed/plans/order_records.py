"""The lasting table of order records behind curated orders.

Each batch appends the best record of every order that it holds, with the place
where it was loaded. An order's current row is the best of its records: the
latest update, ties going to the earliest load. Which batch came first, or came
twice, makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.plans.order_cdc import CURATED_COLUMNS, SOURCE_SYSTEM, winner_order

_ORDER = ("customer_id: bigint, status: string, total_amount: decimal(38,2), is_deleted: boolean, "
          "source_updated_at: timestamp, order_created_at: timestamp")

#: Where a record stands among others of its order (the least is best), and what it says.
RECORDS = ("order_id bigint, place struct<rank: bigint, loaded: timestamp, file: string, row: bigint, element: int>, "
           f"said struct<{_ORDER}>")


def best_records(records: DataFrame, *by: str) -> DataFrame:
    """The best record of each order, within each value of the columns ``by``."""
    place = [c.alias(name) for c, name in zip(winner_order(), ["rank", "loaded", "file", "row", "element"], strict=True)]
    said = F.struct("customer_id", "status", "total_amount", "is_deleted", F.col("updated_at").alias("source_updated_at"),
                    F.col("created_at").alias("order_created_at"))
    best = records.groupBy("order_id", *by).agg(F.min(F.struct(F.struct(*place).alias("place"), said.alias("said"))).alias("best"))
    return best.select("order_id", "best.place", "best.said", *by)


def current_orders(stored: DataFrame) -> DataFrame:
    """The curated table: the best record of each order over all batches."""
    best = stored.groupBy("order_id").agg(F.min(F.struct("place", "said")).alias("best"))
    return best.select("order_id", "best.said.*", F.lit(SOURCE_SYSTEM).alias("source_system")).select(*CURATED_COLUMNS)
