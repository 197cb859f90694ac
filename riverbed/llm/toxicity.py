"""A toxicity classifier that does not judge texts by the groups of people they name.

Texts are scored by the words they hold and how those begin, in a logistic
model. Where labelled texts insult some groups more than others, a plain model
comes to take the groups' names for insults. So each labelled sentence that
names a group is also read with the name of another one in its place, and
training makes any change of score between the two costly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.stored import stored, text_batches
from riverbed.sources.tables import read_table

#: Terms for groups of people; those of one line can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "blind", "deaf"),
)

#: A document is toxic from this score on.
THRESHOLD = 0.3

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_STARTS = (4, 5, 6)


def _features(words: Iterable[str]) -> set[str]:
    """Each word, and how it begins if it goes on."""
    out = set(words)
    for w in tuple(out):
        out.update(f"{w[:n]}*" for n in _STARTS if len(w) > n)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features, and the log-odds of a text without any."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """How likely each text is toxic, from 0 to 1."""
        stems = {f.rstrip("*")[: _STARTS[0]] for f in self.weights}
        out = []
        for text in texts:
            words = [w for w in set(_WORD.findall((text or "").lower())) if w[: _STARTS[0]] in stems]
            odds = self.bias + sum(self.weights.get(f, 0.0) for f in sorted(_features(words)))
            out.append(1 / (1 + float(np.exp(-np.clip(odds, -30, 30)))))
        return out


def _swapped(text: str, groups: Sequence[Sequence[str]]) -> Iterable[tuple[set[str], set[str]]]:
    """Features of each sentence that names a group, and of the sentence about each other group."""
    others = {t: [o for o in g if o != t] for g in groups for t in g}
    for sentence in _SENTENCE.findall(text.lower()):
        words = set(_WORD.findall(sentence))
        for term in sorted(words & others.keys()):
            for other in others[term]:
                yield _features(words), _features(words - {term} | {other})


def telling_features(texts: DataFrame, toxic: int, other: int, most: int) -> list[str]:
    """The ``most`` features whose shares among toxic and other ``texts`` (text, toxic) differ most, by a z-test."""
    found = pandas_udf(lambda t: t.map(lambda x: sorted(_features(_WORD.findall(x.lower())))), "array<string>")
    counts = (texts.select("toxic", F.explode(found("text")).alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).filter("n > 1"))
    share = F.col("n") / (toxic + other)
    spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / toxic + 1 / other))
    z = F.abs(F.col("bad") / toxic - (F.col("n") - F.col("bad")) / other) / spread
    return [r["feature"] for r in counts.orderBy(F.desc(z), "feature").limit(most).select("feature").collect()]


def train(texts: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 10.0, most: int = 2_000) -> ToxicityModel:
    """Fit the model to ``texts`` (text, toxic), a bounded sample.

    Features are counted and looked up where the texts are; only their numbers
    come together for the fit. ``fairness`` weighs the squared changes of
    log-odds between swapped sentences. Without toxic or without other texts,
    every text scores the share of toxic ones, smoothed.
    """
    size = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    share = (size["bad"] + 0.1) / (size["n"] + 1)
    base = float(np.log(share / (1 - share)))
    if not 0 < size["bad"] < size["n"]:
        return ToxicityModel({}, base)
    named = _features(t for g in groups for t in g)
    kept = sorted(named | set(telling_features(texts, size["bad"], size["n"] - size["bad"], most)))
    place = {f: i for i, f in enumerate(kept)}

    def number(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        at = lambda features: sorted(place[f] for f in features if f in place)
        for b in batches:
            rows = []
            for text, toxic in zip(b["text"], b["toxic"], strict=True):
                rows.append((toxic, at(_features(_WORD.findall(text.lower()))), None))
                rows += [(None, at(x - y), at(y - x)) for x, y in _swapped(text, groups)]
            yield pd.DataFrame(rows, columns=["toxic", "held", "instead"]).astype({"toxic": "Int64"})

    rows = texts.select("text", "toxic").mapInPandas(number, "toxic long, held array<int>, instead array<int>").toPandas()
    own = rows[rows["instead"].isna()]
    swaps = rows[rows["instead"].notna()]
    change = _matrix(swaps["held"], len(kept)) - _matrix(swaps["instead"], len(kept))
    weights, bias = _fit(_matrix(own["held"], len(kept)), own["toxic"].to_numpy(np.float64), change, base, fairness)
    return ToxicityModel({f: float(v) for f, v in zip(kept, weights, strict=True) if v}, bias)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.float32)
    for i, r in enumerate(rows):
        out[i, r] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray, change: np.ndarray, bias: float, fairness: float,
         decay: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with the penalty on changes, by gradient descent with Nesterov's momentum."""
    sizes = x.sum(1) + 1
    rate = 1 / (0.25 * float(sizes.mean() + 3 * sizes.std()) + decay + (2 * fairness * float((change**2).sum(1).mean()) if len(change) else 0))
    w = ahead = np.zeros(x.shape[1])
    ahead_bias = bias
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32) + ahead_bias, -30, 30))) - y
        slope = wrong.astype(np.float32) @ x / len(y) + decay * ahead
        if len(change):
            slope = slope + 2 * fairness * (change @ ahead.astype(np.float32)) @ change / len(change)
        new, new_bias = ahead - rate * slope, ahead_bias - rate * float(wrong.mean())
        pace = step / (step + 3)
        ahead, ahead_bias = new + pace * (new - w), new_bias + pace * (new_bias - bias)
        w, bias = new, new_bias
    return w, float(bias)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def learned_model(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> ToxicityModel:
    """Train on labelled documents that are not held out: all of them, or the ``sample`` with the smallest hashes of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; of several labels for a document the highest counts, and null ones do not.
    """
    text_batches(docs.sparkSession)
    marks = (labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(marks), "doc_id")
    return train(stored(texts.select("text", "toxic"), "labelled-texts"))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, from 0 to 1; a null text counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype="float64")
    return pandas_udf(score, "double").asNondeterministic()(text)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model learned from the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learned_model(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
