"""Interleaving sources so that each keeps its target share at every point of the mix.

Each source is a periodic task that needs a fixed share of the slots, and a
slot goes to the block that is due first. For two tasks this schedule has a closed
form: with a share ``p``, the ``n``-th block is released and due so that it takes
the slot in which ``p`` times the slots so far passes ``n + 1/2``. Sources are
therefore put together two by two, the two with the smallest weights first, until
one task is left: each pair shares the slots of the task that it forms. So the slot of
any block follows from its number by arithmetic, with the exact weights, whatever
the number of sources or the size of the corpus.

A pair puts a task off by half a slot at most, and of that, two thirds at most go
on to the tasks that it is made of unless they are sources. So a source is never
two slots from its exact share. A slot holds half a block at most: that makes less than one.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.stored import stored
from riverbed.sources.tables import read_table

#: Precision of the smaller weight of a pair. Slots, times twice this, must fit 64 bits: 2 ** 38 blocks.
PRECISION = 1 << 24

#: Rows of one source that are numbered in one task, on average.
RUN = 20_000

#: One pairing as seen from one side: whether it is the lighter one, and the weights of the lighter and the heavier side.
Step = tuple[bool, int, int]

#: The slot of block ``nth_block``, found from pair to pair along a source's ``path``; :func:`slot_of` says the same.
SLOT = """aggregate(path, nth_block, (n, pair) -> IF(pair.lighter,
    ((2 * n + 1) * (pair.light + pair.heavy) + 2 * pair.light - 1) div (2 * pair.light) - 1,
    n + ((2 * n + 1) * pair.light + pair.heavy) div (2 * pair.heavy)))"""


def slot_of(block: int, path: list[Step]) -> int:
    """The slot of a source's block, both numbered from 0."""
    for lighter, light, heavy in path:
        if lighter:
            block = -(-(2 * block + 1) * (light + heavy) // (2 * light)) - 1
        else:
            block += ((2 * block + 1) * light + heavy) // (2 * heavy)
    return block


def blocks_before(slot: int, path: list[Step]) -> int:
    """How many blocks of a source come before ``slot``."""
    for lighter, light, heavy in reversed(path):
        few = (2 * slot * light + light + heavy) // (2 * (light + heavy))
        slot = few if lighter else slot - few
    return slot


def paths(weights: Mapping[str, float]) -> dict[str, list[Step]]:
    """For each source, the pairings between its own blocks and the slots of the mix."""
    if any(not 0 < w < float("inf") for w in weights.values()):
        raise ValueError("weights must be positive")
    total = sum(weights.values())
    tasks = [(w / total, i, i) for i, w in enumerate(weights.values())]
    heapq.heapify(tasks)
    above: dict[int, tuple[int, Step]] = {}
    while len(tasks) > 1:
        (light, _, a), (heavy, _, b) = heapq.heappop(tasks), heapq.heappop(tasks)
        pair = len(weights) + len(above) // 2
        sides = PRECISION, round(min(heavy / light, 2.0**36) * PRECISION)
        above[a], above[b] = (pair, (True, *sides)), (pair, (False, *sides))
        heapq.heappush(tasks, (light + heavy, pair, pair))
    out = {}
    for i, source in enumerate(weights):
        out[source], at = [], i
        while at in above:
            at, step = above[at]
            out[source].append(step)
    return out


def tempered(sizes: Mapping[str | None, int], power: float) -> dict[str | None, float]:
    """Target weights in proportion to size to a power; below 1, small sources gain."""
    return {s: n**power for s, n in sizes.items()}


def _numbered(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``nth``: each row's number in its source, from 0, in an order that mixes the source's rows.

    Rows are dealt to buckets by a hash, counted per bucket, and numbered
    within it, so that no task sees a whole source.
    """
    buckets = total // RUN + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row_key"), F.lit(buckets)))
    counts = rows.groupBy("source_key", "bucket").agg(F.count("*").alias("n"))
    along = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_key", "bucket", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_key", "bucket").orderBy(F.xxhash64("row_key", F.lit(1)), "row_key")
    return (rows.withColumn("at", F.row_number().over(inside)).join(counts, ["source_key", "bucket"])
            .withColumn("nth", F.col("before") + F.col("at") - 1).drop("bucket", "before", "at"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, power: float = 0.8,
        block: int = 16, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Where each document comes in the mix.

    ``weights`` gives every source's target weight, null included; without it
    the weights are the sources' sizes to the given ``power``. The mix ends
    when every source has been read in full at least once: sources with a
    weight above their share of the corpus start over and go on, so no
    document is left out. At every point of the mix each source is within
    ``block`` documents of its target; up to half as many follow each other,
    or as many as the smallest source has, so that none is repeated just to fill up.

    Returns the document's own columns in ``row``, ``epoch`` (how often the
    source had been read before, from 0) and ``position``, which orders the mix. Positions of a
    source's unfinished last block are left free, and no two rows share one.
    Rows whose key is null or repeated each get a place of their own. An
    empty table gives an empty mix. A source without a weight is an error.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("row_key"), F.col(source).alias("source_name"),
                       F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("none")).alias("source_key"))
    sizes = {r["source_key"]: (r["source_name"], r["n"]) for r in rows.groupBy("source_key", "source_name")
             .agg(F.count("*").alias("n")).collect()}  # a row for each source
    if weights is None:
        targets = tempered({k: n for k, (_, n) in sizes.items()}, power)
    else:
        if unknown := [name for name, _ in sizes.values() if name not in weights]:
            raise ValueError(f"no weight for sources {unknown[:5]}")
        targets = {k: weights[name] for k, (name, _) in sizes.items()}
    plan, run = paths(targets), max(1, min([block // 2, *(n for _, n in sizes.values())]))

    # Slots until the last block of the source that takes longest has been read.
    slots = max((slot_of((n - 1) // run, plan[s]) + 1 for s, (_, n) in sizes.items()), default=0)
    limits = [(s, plan[s], n, run * blocks_before(slots, plan[s])) for s, (_, n) in sizes.items()]
    # Written, so that the planner knows its size and sends it to all tasks only if it is small.
    limits = stored(docs.sparkSession.createDataFrame(
        limits, "source_key string, path array<struct<lighter:boolean,light:long,heavy:long>>, size long, room long"), "source-paths")

    numbered = _numbered(rows, sum(n for _, n in sizes.values()))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.floor((F.col("room") - 1 - F.col("nth")) / F.col("size")))))
    placed = (numbered.join(limits, "source_key").select("*", copies.alias("epoch"))
              .withColumn("run", F.col("epoch") * F.col("size") + F.col("nth"))
              .withColumn("nth_block", F.floor(F.col("run") / run)))
    return placed.select("row", "epoch", (F.expr(SLOT) * run + F.col("run") % run).alias("position"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the order of the mix: files and the rows in them follow it. All columns stay."""
    return mix(docs).repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which to read all documents so that sources keep their tempered weights."""
    return mix(read_table(spark, sf_dir, "documents").select("doc_id", "source")).select("row.*", "epoch", "position")
