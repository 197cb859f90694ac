"""Late, repeated and malformed input must not cost or change other rows. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import json

from riverbed.operators.payloads import split_documents

MOVES = "move_id long, store_id long, sku_id string, qty_delta int, received_at timestamp"


def test_array_after_white_space_is_split(spark):
    lines = spark.createDataFrame([('\t[{"a": 1}, {"a": 2}]',), (' {"a": 3}',)], "value string")
    assert sorted(str(r.element_index) for r in split_documents(lines, "value").collect()) == ["0", "1", "None"]


def _loads(spark, folder, rows):
    """Land order rows (order, status, day of update, day of load), one folder for each load day."""
    at = lambda day: dt.datetime(2025, 9, day)
    text = lambda order, status, updated: json.dumps({"order_id": order, "customer_id": order, "status": status, "updated_at": at(updated).isoformat() + "Z"})
    lines = [(text(order, status, updated), f"f{loaded}", i, at(loaded), at(loaded).date()) for i, (order, status, updated, loaded) in enumerate(rows)]
    df = spark.createDataFrame(lines, "raw_payload string, file_name string, file_row_number long, ingestion_timestamp timestamp, load_day date")
    df.write.mode("append").partitionBy("load_day").parquet(folder)
    return df.schema
