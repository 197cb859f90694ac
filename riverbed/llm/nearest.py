"""Exact top-k search by inner product over an index of pivots and distances.

Vectors get one more component that makes them all equally long; then the
greatest inner product is the smallest distance. Each vector is keyed by its
nearest pivot and its distance from it, cut into rings. By the triangle
inequality a ring's distances from its pivot bound its distance from a query:
a first pass searches each query's most promising rings until they hold ``k``
vectors, a second one every ring that could still hold a better or equal one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.stored import stored
from riverbed.sources.tables import read_table

#: Pivots, the rows they are chosen from, and rings that a pivot's vectors are cut into at most.
PIVOTS, SAMPLE, RINGS = 32, 2_000, 12

#: Vectors of a ring, and queries, that are multiplied in one task.
BLOCK, QUERIES = 8_192, 4_096

HITS = "query_id long, vec_id long, score long"


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``: each component times ``scale``, rounded down to a whole number.

    Rows whose vector is null, or holds null, infinite or undefined components, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def _matrix(vectors: pd.Series, dim: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), dim), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where every sum is a whole number that it can hold."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _distances(a: np.ndarray, length: float, pivots: np.ndarray, query: bool = False) -> np.ndarray:
    """From each row of ``a``, made ``length`` long by one more component, to each pivot; a query gets 0 there."""
    a = a.astype(np.float64)
    squares = (a * a).sum(1)
    more = np.zeros(len(a)) if query else np.sqrt(np.maximum(0, length**2 - squares))
    inner = np.column_stack([a, more]) @ pivots.T
    return np.sqrt(np.maximum(0, (squares + more**2)[:, None] + (pivots**2).sum(1)[None] - 2 * inner))


def _spread_pivots(rows: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows, each the farthest from those before."""
    chosen, gap = [0], ((rows - rows[0]) ** 2).sum(1)
    while len(chosen) < PIVOTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((rows - rows[chosen[-1]]) ** 2).sum(1))
    return rows[chosen]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with ``vectors``; both have ``vec_id`` and ``v``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``, and a query is not its own neighbour. With
    fewer than ``k`` other vectors all are returned. Vectors of different
    lengths are filled up with zeros. The pivots come from the ``SAMPLE`` rows
    with the smallest hashes; they decide how much is skipped, never the result.
    """
    session = vectors.sparkSession
    vectors = stored(vectors.select("vec_id", "v"), "vectors")
    queries = stored(queries.select("vec_id", "v").dropDuplicates(["vec_id"]), "vector-queries")
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    shape = vectors.agg(F.max(F.size("v")).alias("dim"), F.max(square).alias("square")).first()
    widest = queries.agg(F.max(F.size("v")).alias("dim"), F.count("*").alias("n")).first()
    if shape["dim"] is None or not widest["n"]:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dim, length = max(shape["dim"], widest["dim"], 1), float(np.sqrt(shape["square"]))
    sample = vectors.orderBy(F.xxhash64("v"), "vec_id").limit(SAMPLE).toPandas()
    rows = _matrix(sample["v"], dim).astype(np.float64)
    pivots = _spread_pivots(np.column_stack([rows, np.sqrt(np.maximum(0, length**2 - (rows**2).sum(1)))]))
    width = max(2 * length / RINGS, 1e-9)

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            m = _matrix(b["v"], dim)
            far = _distances(m, length, pivots)
            near = far.argmin(1)
            gap = far[np.arange(len(b)), near]
            yield pd.DataFrame({"vec_id": b["vec_id"], "v": [r.tobytes() for r in m], "pivot": near, "gap": gap, "ring": (gap / width).astype(np.int64)})

    index = stored(vectors.mapInPandas(key, "vec_id long, v binary, pivot long, gap double, ring long"), "vector-index")
    rings = (index.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("gap").alias("low"), F.max("gap").alias("high"))
             .orderBy("pivot", "ring").toPandas())  # PIVOTS times RINGS rows at most, and one each for rounding
    parts = np.maximum(1, -(-rings["n"].to_numpy() // BLOCK))
    groups = widest["n"] // QUERIES + 1

    def bounds(m: np.ndarray) -> np.ndarray:
        """The highest inner product that each ring (column) can have with each row."""
        far = _distances(m, length, pivots, query=True)[:, rings["pivot"].to_numpy()]
        gap = np.maximum(0, np.maximum(rings["low"].to_numpy() - far, far - rings["high"].to_numpy()))
        squares = (m.astype(np.float64) ** 2).sum(1)[:, None]
        best = (squares + length**2 - gap**2) / 2
        return best + 1e-6 * (1 + np.abs(best) + squares + length**2)

    def expand(least: bool):
        """Pair queries with the rings to search: the most promising first, or all others that may reach ``least``."""
        def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                m = _matrix(b["v"], dim)
                best = bounds(m)
                order = np.argsort(-best, axis=1, kind="stable")
                held = np.cumsum(rings["n"].to_numpy()[order], axis=1)
                first = np.zeros(best.shape, dtype=bool)
                np.put_along_axis(first, order, np.column_stack([np.zeros(len(b)), held[:, :-1]]) <= k, axis=1)
                if least:
                    first = ~first & (best >= b["least"].to_numpy()[:, None])
                q, r = np.nonzero(first)
                times = parts[r]
                q, r = np.repeat(q, times), np.repeat(r, times)
                part = np.arange(len(q)) - np.repeat(np.cumsum(times) - times, times)
                raw = [x.tobytes() for x in m]
                yield pd.DataFrame({"query_id": b["vec_id"].to_numpy()[q], "q": [raw[i] for i in q], "cell": r, "part": part,
                                    "least": b["least"].to_numpy()[q] if least else np.iinfo(np.int64).min})
        return pairs

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        x = x.sort_values("vec_id")
        ids, mine = x["vec_id"].to_numpy(), np.frombuffer(b"".join(x["v"]), dtype=np.int64).reshape(-1, dim)
        out = []
        for i in range(0, len(q), 256):
            some = q.iloc[i : i + 256]
            scores = _products(np.frombuffer(b"".join(some["q"]), dtype=np.int64).reshape(-1, dim), mine)
            for query, least, row in zip(some["query_id"], some["least"], scores, strict=True):
                at = np.flatnonzero((ids != query) & (row >= least))
                if len(at) > k:
                    floor = np.partition(row[at], len(at) - k)[len(at) - k]
                    at = at[row[at] >= floor]
                at = at[np.argsort(-row[at], kind="stable")][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(out)

    cells = session.createDataFrame([(int(p), int(r), i, int(n)) for i, (p, r, n) in enumerate(zip(rings["pivot"], rings["ring"], parts, strict=True))],
                                    "pivot long, ring long, cell long, parts long")
    dealt = (index.join(F.broadcast(cells), ["pivot", "ring"])
             .select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
                     F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))

    def hits(asked: DataFrame, least: bool) -> DataFrame:
        pairs = asked.mapInPandas(expand(least), "query_id long, q binary, cell long, part long, least long")
        pairs = pairs.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
        by = ["cell", "part", "group"]
        return pairs.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInPandas(search, HITS)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    first = stored(ranked(hits(queries, False)), "vector-hits")
    reached = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    asked = queries.join(reached, "vec_id", "left").fillna({"least": np.iinfo(np.int64).min})
    found = ranked(first.drop("rank").unionByName(hits(asked, True)))
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
