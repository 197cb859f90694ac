"""Embeddings as vectors of whole numbers, for work whose results must be exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Components, once scaled, must stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def packed(vectors: DataFrame, dims: int) -> DataFrame:
    """``v``, an array of whole numbers, as the bytes of ``dims`` 64-bit numbers; shorter vectors end in zeros."""
    @pandas_udf("binary")
    def pack(v: pd.Series) -> pd.Series:
        rows = np.zeros((len(v), dims), dtype=np.int64)
        for i, x in enumerate(v):
            rows[i, : len(x)] = x
        if len(rows) and max(int(rows.max(initial=0)), -int(rows.min(initial=0))) >= LARGEST:
            raise ValueError(f"a component is {LARGEST} or more once scaled, so distances would not fit 64 bits")
        return pd.Series([r.tobytes() for r in rows], dtype=object)

    return vectors.withColumn("v", pack("v"))


def unpacked(v: pd.Series, dims: int) -> np.ndarray:
    """One row for each packed vector."""
    return np.frombuffer(b"".join(v), dtype=np.int64).reshape(-1, dims)
