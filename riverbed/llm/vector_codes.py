"""Vectors as a few bytes: each part of a vector is replaced by the number of its nearest codebook entry.

A batch of vectors has far fewer distinct values in a dimension than rows. So
the squared difference of each distinct value to all entries is worked out once
and put into a table; a part's distances are then rows of such tables, looked
up by value and added. The dictionaries belong to a batch, so tables stay small
whatever the range of values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.stored import stored
from riverbed.llm.vectors import packed, scaled, unpacked, usable
from riverbed.sources.tables import read_table

#: Parts of a vector, entries of a part's codebook (256 at most, as a code is one byte), and rounds of moving them.
PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Vectors whose distances to all entries are in memory at a time.
ROWS = 2_048

CODED = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first one of equals, and its squared distance."""
    widest = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    small = 4 * widest**2 * x.shape[1] < 2**31
    tables, codes = [], []
    for column, entry in zip(x.T, entries.T, strict=True):
        values, code = np.unique(column, return_inverse=True)
        tables.append(((values[:, None] - entry[None]) ** 2).astype(np.int32 if small else np.int64))
        codes.append(code)
    near, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(x), ROWS):
        sums = tables[0][codes[0][start : start + ROWS]]
        for table, code in zip(tables[1:], codes[1:], strict=True):
            sums += table[code[start : start + ROWS]]
        near.append(sums.argmin(1))
        distance.append(sums[np.arange(len(sums)), near[-1]].astype(np.int64))
    return np.concatenate(near), np.concatenate(distance)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Encode ``vectors`` (``vec_id``, ``v`` and ``label``) by codebooks learned from all of them.

    ``v`` holds whole numbers. Vectors shorter than the longest one, rounded up
    to a multiple of ``parts``, are filled up with zeros. A part's codebook
    starts as that part of the vectors with the smallest ``vec_id``; null ids
    go last, and of equal ids the smaller vector first. Each round moves
    entries to the mean of their parts, rounded down; unused ones stay.
    Repeated rows count each time; an empty table gives an empty result.

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared
    distance to the entries), ``label_error`` (its sum over equal labels, nulls
    together) and ``codebooks_sha256``, of all entries' components.
    """
    session = vectors.sparkSession
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte can name 1 to 256 entries")
    longest = vectors.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return session.createDataFrame([], CODED)
    width = max(1, -(-longest // parts))
    dims = width * parts
    index = stored(packed(vectors.select("vec_id", "label", "v"), dims), "vectors-to-encode")
    first = index.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).toPandas()
    books = unpacked(first["v"], dims).reshape(-1, parts, width).transpose(1, 0, 2).copy()

    def totals(books: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """One row for each entry that is used, whatever the number of vectors."""
            n, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
            for b in batches:
                x = unpacked(b["v"], dims).reshape(-1, parts, width)
                for p in range(parts):
                    near, _ = nearest_entries(x[:, p], books[p])
                    n[p] += np.bincount(near, minlength=len(n[p]))
                    np.add.at(sums[p], near, x[:, p])
            part, entry = np.nonzero(n)
            yield pd.DataFrame({"part": part, "entry": entry, "n": n[part, entry], "sums": list(sums[part, entry])})
        return add

    for _ in range(rounds):
        added = (index.select("v").mapInPandas(totals(books), "part int, entry int, n long, sums array<long>")
                 .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
                 .toPandas())  # the size of the codebooks at most
        books[added["part"], added["entry"]] = added[[f"s{i}" for i in range(width)]].to_numpy(np.int64) // added["n"].to_numpy()[:, None]

    @pandas_udf("code string, error long")
    def encode(v: pd.Series) -> pd.DataFrame:
        x = unpacked(v, dims).reshape(-1, parts, width)
        found = [nearest_entries(x[:, p], books[p]) for p in range(parts)]
        codes = np.column_stack([near for near, _ in found]).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(distance for _, distance in found)})

    coded = stored(index.select("vec_id", "label", encode("v").alias("as")).select("vec_id", "label", "as.*"), "vector-codes")
    # Written, so that the planner knows its size and sends it to all tasks only if it is small.
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings with finite components, each taken as 1,024ths."""
    rows = read_table(spark, sf_dir, "embeddings").filter(usable("embedding"))
    return vector_codes(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", scaled("embedding", 1024).alias("v")))
