"""Near-duplicate documents by dart throwing: weighted MinHash signatures, joined band by band.

A text is the set of its runs of five words, each with a weight. Picture every
run as a strip as wide as its weight. Darts fall on the strips at places and
times that depend on nothing but the run, so texts with a run in common see
the same darts there. Each dart names one of ``COORDINATES``; the earliest
dart on a text's strips is that coordinate's value. Two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Texts that agree in all coordinates of a band are candidates. They are not
all compared pair by pair: each bucket picks a few texts at random and compares
the others with those, exactly, and what is alike is joined. A few such rounds
leave little to do in large groups. In buckets whose texts are still not all in
one class, every pair that can be alike is then found by its rarest runs and
compared, so no two candidates that are alike stay apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.stored import stored, text_batches
from riverbed.sources.tables import read_table

#: Words of a run, and how similar the sets of two near-duplicates are at least.
RUN, SIMILARITY = 5, 0.8

#: Coordinates of a signature, and how many make a band: two texts at the limit share none of 25 bands once in 20,000 cases.
COORDINATES, BAND = 125, 5

#: Texts of a bucket that the others are compared with in a round, and how many rounds there are at most.
PICKS, ROUNDS = 6, 3

#: Texts with the same run that are compared with others in one task, about.
SHARED = 1_000

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SHIFT = np.uint64(32)

#: Chances of no dart, at most one, at most two and so on, where one is expected.
_POISSON = np.cumsum([np.exp(-1) / np.prod(np.arange(1, n + 1, dtype=float)) for n in range(16)])

_tables: dict[str, np.ndarray] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> _SHIFT)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, at least ``n`` of them."""
    name = f"{base}"
    if len(_tables.get(name, ())) < n:
        with np.errstate(over="ignore"):
            _tables[name] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 1 << 16) - 1, base, dtype=np.uint64)]), dtype=np.uint64)
    return _tables[name]


def _letters() -> np.ndarray:
    """Which code points belong to words."""
    if "letters" not in _tables:
        _tables["letters"] = np.array([chr(i).isalnum() for i in range(0x110000)])
    return _tables["letters"]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, whatever its case; words are runs of letters and digits."""
    x = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
    if not len(x):
        return np.empty(0, np.uint64)
    inside = np.concatenate([[False], _letters()[x], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((x.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(x))[: len(x)], dtype=np.uint64)])
    return _mixed((sums[end] - sums[begin]) * _powers(_INVERSE, len(x))[begin])


def runs(text: str) -> tuple[np.uint64, np.ndarray, np.ndarray]:
    """A hash of all words in order, the hashes of the distinct runs of words, and how often each occurs.

    Fewer words than a run has are one run; a text without words is one run by itself.
    """
    words = word_hashes(text)
    if not len(words):
        words = np.frombuffer(hashlib.md5(text.encode()).digest()[:8], dtype=np.uint64) if text else np.zeros(1, np.uint64)
    whole = np.bitwise_xor.reduce(_mixed(words + _powers(_ODD, len(words))[: len(words)]))
    size = min(RUN, len(words))
    found = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        found = found * np.uint64(_ODD) + words[i : len(words) - size + 1 + i]
    return whole, *np.unique(_mixed(found), return_counts=True)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """The earliest dart for each of ``size`` coordinates on a set of hashed elements with positive weights.

    The plane of weight and time is cut into cells in which one dart is
    expected: weights up to 1, up to 2, up to 4 and so on, and times so much
    shorter. Only times up to which all coordinates should have been named are
    looked at, later ones if some were not.
    """
    until = (size * np.log(size) + 2 * size) / float(weights.sum())
    while True:
        values, times, names = [], [], []
        low, width = 0.0, 1.0
        while (reached := np.flatnonzero(weights > low)).size:
            steps = np.arange(int(np.ceil(until * width)), dtype=np.uint64)
            cells = _mixed(elements[reached][:, None] ^ _mixed(steps + np.uint64(int(low) << 32) + np.uint64(1))[None, :]).ravel()
            count = np.searchsorted(_POISSON, (cells >> np.uint64(11)).astype(np.float64) * 2.0**-53, side="right")
            begin, most = np.tile(steps.astype(np.float64), len(reached)), np.repeat(weights[reached], len(steps))
            dart = 0
            while (at := np.flatnonzero(count > dart)).size:
                value = _mixed(cells[at] + np.uint64((dart * 2 + 1) * 0xA24BAED4963EE407 % (1 << 64)))
                place = _mixed(value)
                time = (begin[at] + (value >> _SHIFT).astype(np.float64) * 2.0**-32) / width
                hit = (low + width * (place >> _SHIFT).astype(np.float64) * 2.0**-32 < most[at]) & (time <= until)
                values.append(place[hit] ^ value[hit])
                times.append(time[hit])
                names.append(((place[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64))
                dart += 1
            low, width = low + width, max(1.0, low + width)
        value, time, name = np.concatenate(values), np.concatenate(times), np.concatenate(names)
        order = np.lexsort((value, time))[::-1]
        out, named = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
        out[name[order]], named[name] = value[order], True  # of several values for a coordinate the last one, the earliest dart, stays
        if named.all():
            return out
        until *= 2


def _bands(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(-1, BAND)
    out = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND):
        out = _mixed(out * np.uint64(_ODD) + rows[:, i])
    return out.view(np.int64)


def text_key(text: Column) -> Column:
    """A hash that texts with the same words in the same order share; null counts as empty."""
    def key(texts: pd.Series) -> pd.Series:
        return pd.Series([runs(t or "")[0] for t in texts], dtype="uint64").astype("int64")
    return pandas_udf(key, "long").asNondeterministic()(text)


def _signed(counted: bool):
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            key, found, times = runs(t or "")
            bands = _bands(dart_signature(found, times.astype(np.float64) if counted else np.ones(len(found))))
            if counted:  # the second time a run occurs is an element of its own, and so on
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                found = _mixed(np.repeat(found, times) + nth.astype(np.uint64))
            rows.append((key.astype(np.int64), bands, np.unique((found >> _SHIFT).astype(np.uint32)).tobytes()))
        return pd.DataFrame(rows, columns=["key", "bands", "runs"])
    return pandas_udf(sign, "key long, bands array<long>, runs binary").asNondeterministic()


def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both))
    return pd.Series(out, dtype="float64")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (its smallest node) for every node of ``links`` (a, b)."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("class")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near")))
        new = labels.join(near, "node").select("node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        # A class is a node too: take over the class that it has by now.
        jump = labels.select(F.col("node").alias("class"), F.col("class").alias("further"))
        new = stored(new.join(jump, "class", "left").select("node", "old", F.least("class", "further").alias("class")), "labels")
        moved = new.filter("class != old").limit(1).count()
        labels = new.select("node", "class")
        if not moved:
            return labels


def _possible_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``texts`` (key, class, runs) of unlike classes, among them all whose sets are as alike as ``similarity``.

    Put the runs of all texts in one order. Two sets that are alike have so
    many runs in common that the first of these comes early in both, and
    earlier still in the smaller set. Runs that only one class has are first
    in that order, then rare ones, so few texts meet.
    """
    numbers = pandas_udf(lambda runs: runs.map(lambda x: np.frombuffer(x, dtype=np.int32)), "array<int>")
    texts = texts.withColumn("size", F.octet_length("runs") / 4)
    each = texts.select("key", "class", "size", F.explode(numbers("runs")).alias("run"))
    often = each.groupBy("run").agg(F.count("*").alias("often"), F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    ranked = (each.join(often.select("run", "often"), "run").groupBy("key", "class", "size")
              .agg(F.sort_array(F.collect_list(F.struct("often", "run"))).alias("ranked")))
    ranked = ranked.select("key", "class", "size", (F.col("size") - F.size("ranked")).alias("before"), F.posexplode("ranked").alias("at", "r"))
    left = F.col("size") - F.col("before") - F.col("at")  # runs from this one on
    early = ranked.select("key", "class", "size", "r.run", left.alias("left"), F.floor(F.col("r.often") / SHARED).alias("parts"))
    early = stored(early.filter(F.col("left") >= similarity * F.col("size") - 1e-6), "early-runs")

    both = similarity / (1 + similarity)  # the part of two sizes' sum that alike sets have in common at least
    small = early.filter(F.col("left") >= 2 * both * F.col("size") - 1e-6).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts") + 1)).alias("s")
    large = early.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts")))).alias("l")
    met = ((F.col("s.run") == F.col("l.run")) & (F.col("s.part") == F.col("l.part")) & (F.col("s.class") != F.col("l.class"))
           & (F.struct("s.size", "s.key") < F.struct("l.size", "l.key"))
           & (F.least("s.left", "l.left") >= both * (F.col("s.size") + F.col("l.size")) - 1e-6))
    return small.join(large, met).select(F.col("s.class").alias("class"), F.col("l.class").alias("other_class"),
                                         F.col("s.key").alias("a"), F.col("l.key").alias("b")).distinct()


def duplicate_classes(texts: DataFrame, similarity: float = SIMILARITY, counted: bool = False) -> tuple[DataFrame, DataFrame]:
    """Find near-duplicates among ``texts`` (row_id, text).

    Returns the rows with the ``key`` of their text, and the ``class`` of
    every key that has a near-duplicate: the smallest key that it is linked
    with, directly or through others. Runs of words weigh the same, or with
    ``counted`` as much as they are frequent in the text.
    """
    text_batches(texts.sparkSession)
    signed = texts.select("row_id", _signed(counted)("text").alias("s"))
    signed = stored(signed.select("row_id", "s.*"), "signatures")
    dealt = signed.select("key", F.explode("bands").alias("bucket"))

    shared = dealt.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high").select("bucket")
    members = stored(dealt.join(shared, "bucket").distinct(), "buckets")
    sets = stored(signed.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("runs").alias("runs")), "runs")
    alike = pandas_udf(_similarity, "double").asNondeterministic()
    classes = stored(members.select(F.col("key").alias("node"), F.col("key").alias("class")).distinct(), "classes")

    def mixed_buckets() -> DataFrame:
        held = members.join(classes.withColumnRenamed("node", "key"), "key")
        mixed = held.groupBy("bucket").agg(F.min("class").alias("main"), F.max("class").alias("high")).filter("main < high")
        return held.join(mixed.drop("high"), "bucket")

    def joined(pairs: DataFrame) -> DataFrame | None:
        """The classes after those of alike ``pairs`` are joined; none if no pair is alike."""
        scored = (pairs.join(sets.select(F.col("key").alias("a"), F.col("runs").alias("x")), "a")
                  .join(sets.select(F.col("key").alias("b"), F.col("runs").alias("y")), "b"))
        links = stored(scored.filter(alike("x", "y") >= similarity).select(F.col("class").alias("a"), F.col("other_class").alias("b")).distinct(), "links")
        if not links.limit(1).count():
            return None
        new = components(links).select(F.col("node").alias("class"), F.col("class").alias("new"))
        return stored(classes.join(new, "class", "left").select("node", F.coalesce("new", "class").alias("class")), "classes")

    for turn in range(ROUNDS):
        # The class with the smallest key tends to be a bucket's largest. The others' texts are compared with some of
        # its texts and with one of their own. Buckets with much the same texts pick the same ones.
        held = mixed_buckets()
        masks = [F.xxhash64(F.lit(turn), F.lit(i)) for i in range(PICKS if turn else 2)]
        inside = F.col("class") == F.col("main")
        picks = [F.min(F.when(inside if i else ~inside, F.col("key").bitwiseXOR(m))).bitwiseXOR(m) for i, m in enumerate(masks)]
        picked = held.groupBy("bucket").agg(F.array_distinct(F.array(*picks)).alias("others"))
        pairs = held.filter(~inside).join(picked, "bucket").select("key", "class", F.explode("others").alias("other")).distinct()
        pairs = pairs.join(classes.select(F.col("node").alias("other"), F.col("class").alias("other_class")), "other").filter("class != other_class")
        pairs = pairs.select("class", "other_class", F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
        if (new := joined(pairs)) is None:
            break
        classes = new
    apart = mixed_buckets().select("key", "class").distinct().join(sets, "key")
    return signed.select("row_id", "key"), joined(_possible_pairs(apart, similarity)) or classes


def near_duplicates(docs: DataFrame, counted: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among a document's near-duplicates, itself included.

    Null texts count as empty, and all empty texts are duplicates. Repeated
    rows stay, one result each; other columns are ignored. With ``counted``,
    runs of words weigh as much as they are frequent in a text.
    """
    rows, classes = duplicate_classes(docs.select(F.col("doc_id").alias("row_id"), "text"), counted=counted)
    rows = rows.join(classes.withColumnRenamed("node", "key"), "key", "left").select("row_id", F.coalesce("class", "key").alias("class"))
    least = rows.groupBy("class").agg(F.min("row_id").alias("class_id"))
    return rows.join(least, "class").select(F.col("row_id").alias("doc_id"), "class_id")


def without_near_duplicates(docs: DataFrame, counted: bool = False) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id; all columns stay.

    Of rows that share that id and their words, one stays. ``counted`` is as for ``near_duplicates``.
    """
    rows, classes = duplicate_classes(docs.select(F.col("doc_id").alias("row_id"), "text"), counted=counted)
    rows = rows.groupBy("row_id", "key").agg(F.count("*").alias("rows"))
    rows = rows.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("class", F.coalesce("class", "key"))
    order = F.struct(F.col("row_id").isNull(), "row_id", "key")
    kept = stored(rows.groupBy("class").agg(F.min_by(F.struct("row_id", "key", "rows"), order).alias("kept")).select("kept.*"), "kept")
    marked = docs.withColumn("_key", text_key(F.col("text"))).alias("d").join(
        kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.row_id")) & (F.col("d._key") == F.col("k.key")))
    marked = marked.select("d.*", F.col("k.rows").alias("_rows"))
    once, more = marked.filter("_rows = 1"), marked.filter("_rows > 1").dropDuplicates(["doc_id", "_key"])
    return once.unionByName(more).select(*docs.columns)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
