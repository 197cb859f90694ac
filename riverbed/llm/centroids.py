"""Clusters around centroids, with a search that looks at coarse coefficients first.

The Walsh-Hadamard transform turns a vector of whole numbers into as many
whole coefficients and keeps squared distances but for a constant factor. The
first coefficients describe a vector's coarse shape, in which most of the
difference between unlike vectors lies. So a few of them already show that most
centroids are farther away than the best one, and only the others are compared
in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.stored import stored
from riverbed.llm.vectors import packed, scaled, unpacked, usable
from riverbed.sources.tables import read_table

#: Centroids, rounds of moving them, and components of a vector (a power of two).
CLUSTERS, ROUNDS, DIMS = 8, 10, 64

CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def walsh_matrix(dims: int) -> np.ndarray:
    """Rows of 1 and -1, from the one that never changes sign to the one that does at each step."""
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < dims:
        rows = np.block([[rows, rows], [rows, -rows]])
    if len(rows) != dims:
        raise ValueError(f"{dims} is no power of two")
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(1))]


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, the smaller one of equals, and its squared distance.

    Both arguments hold coefficients. Squared differences are summed over
    the first 4 coefficients, then up to 8, 16 and so on. A centroid
    whose sum exceeds the whole distance of the one that led at first is out.
    """
    dims = x.shape[1]
    if max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max())) >= 2**27:  # 64-bit sums could overflow
        x, centroids = x.astype(object), centroids.astype(object)
    width = min(4, dims)
    sums = ((x[:, None, :width] - centroids[None, :, :width]) ** 2).sum(2)
    bound = ((x - centroids[sums.argmin(1)]) ** 2).sum(1)[:, None]
    while width < dims:
        row, centroid = np.nonzero(sums <= bound)
        sums[row, centroid] += ((x[row, width : 2 * width] - centroids[centroid, width : 2 * width]) ** 2).sum(1)
        width *= 2
    best = sums.argmin(1)
    return best, (sums[np.arange(len(x)), best] // dims).astype(np.int64)


def clusters(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMS, seed: str = "3:") -> DataFrame:
    """Assign each of ``vectors`` (``vec_id`` and ``v``, ``dims`` whole numbers) to one of ``k`` centroids.

    The centroids start as the vectors whose ``seed`` and ``vec_id`` have
    the smallest SHA-256; of rows with one id, the smaller vector goes
    first, and a null id counts as empty text. Each round moves them to the
    mean of their vectors, rounded down; one without vectors stays.
    Fewer than ``k`` vectors give as many centroids; repeated rows count each
    time; an empty table gives an empty result.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), its sums over the
    cluster (``cluster_inertia``) and over all vectors (``inertia``), and
    ``centroid_sha256``, of the centroid's components joined by commas.
    """
    session, walsh = vectors.sparkSession, walsh_matrix(dims)

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["v"] = [r.tobytes() for r in unpacked(b["v"], dims) @ walsh.T]
            yield b

    index = stored(packed(vectors.select("vec_id", "v"), dims).mapInPandas(transform, "vec_id long, v binary"), "vector-coefficients")
    start = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = index.orderBy(start, "v").limit(k).toPandas()
    if not len(first):
        return session.createDataFrame([], CLUSTERED)
    centroids = unpacked(first["v"], dims) @ walsh // dims

    def totals(centroids: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """One row for each centroid, whatever the number of vectors."""
            sums, n = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
            for b in batches:
                x = unpacked(b["v"], dims)
                near, _ = nearest_centroids(x, centroids)
                for c in range(len(centroids)):
                    sums[c] += x[near == c].sum(0)
                n += np.bincount(near, minlength=len(centroids))
            yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": n, "sums": list(sums)})
        return add

    for _ in range(rounds):
        added = (index.select("v").mapInPandas(totals(centroids @ walsh.T), "cluster int, n long, sums array<long>")
                 .groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(dims)])
                 .filter("n > 0").toPandas())  # a row for each centroid at most
        sums = added[[f"s{i}" for i in range(dims)]].to_numpy(np.int64) @ walsh // dims
        centroids[added["cluster"]] = sums // added["n"].to_numpy()[:, None]

    final = centroids @ walsh.T

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            near, distance = nearest_centroids(unpacked(b["v"], dims), final)
            yield pd.DataFrame({"vec_id": b["vec_id"], "cluster": near, "distance": distance})

    assigned = stored(index.mapInPandas(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = session.createDataFrame([(c, inertia[c], sum(inertia.values()), digest(centroids[c])) for c in inertia],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 finite components, each taken as 1,024ths."""
    rows = read_table(spark, sf_dir, "embeddings").filter(usable("embedding") & (F.size("embedding") == DIMS))
    return clusters(rows.select(F.col("vec_id").cast("long").alias("vec_id"), scaled("embedding", 1024).alias("v")))
