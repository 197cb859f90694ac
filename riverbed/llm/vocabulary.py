"""Tokenizer files, read once and handed to the tasks.

The files are a few megabytes at most. They are read where the job starts, so
executors need no copy of their own.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from riverbed.llm.stored import text_batches

#: No vocabulary that is handed to every task may be larger.
MOST_BYTES = 64 << 20


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast[bytes]:
    """The bytes of ``name`` in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    text_batches(spark)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if os.path.getsize(path) > MOST_BYTES:
        raise ValueError(f"{path} is larger than {MOST_BYTES} bytes")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
