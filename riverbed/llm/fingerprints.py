"""Fingerprints of texts from closed syncmers.

A stretch of ``K`` characters is an anchor if, of the ``S``-character pieces in
it, one at either edge has the smallest hash. That depends on nothing outside
the stretch, so texts that share a passage share its anchors, wherever it
stands. A fingerprint keeps the ``KEPT`` smallest anchor hashes, from which
the share of anchors that two texts have in common can be estimated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.stored import text_batches

#: Characters of an anchor and of the pieces compared in it: K - S must be a power of two, S = 8 and K = 24.
K, S = 24, 8

#: Anchors in a fingerprint, each as eight hexadecimal digits.
KEPT = 96

_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in code points) and 32-bit hashes of the anchors of ``text``."""
    x = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    if len(x) < K:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    for n in (1, 2, 4):  # hashes of 2, 4 and then S characters
        x = x[:-n] * _power(n) + x[n:]
    pieces = _mixed(x)
    least = pieces
    for n in (1, 2, 4, 8):  # the smallest of 2, 4, 8 and then K - S pieces
        least = np.minimum(least[:-n], least[n:])
    least = np.minimum(least[:-1], least[1:])
    at = np.flatnonzero((pieces[: len(least)] == least) | (pieces[K - S :] == least))
    whole = _mixed((x[at] * _power(S) + x[at + S]) * _power(S) + x[at + 2 * S])
    return at, (whole >> np.uint64(32)).astype(np.uint32)


def sketch(text: str) -> np.ndarray:
    """The smallest distinct anchor hashes, ascending; a text without anchors has one hash for the whole of it."""
    found = np.unique(anchors(text)[1])[:KEPT]
    if not len(found) and text:
        found = np.frombuffer(hashlib.md5(text.encode()).digest()[:4], dtype=np.uint32)
    return found


def shared(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of anchors in common, from two sketches; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a, b)[:KEPT]
    return float(np.isin(both, a, assume_unique=True).dot(np.isin(both, b, assume_unique=True).astype(np.int64))) / len(both)


def _written(s: np.ndarray) -> str:
    return s.astype(">u4").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; a null text counts as empty, and an empty one has an empty fingerprint."""
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _written(sketch(t or "")))
    return pandas_udf(of, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from 0 to 1, by their fingerprints."""
    read = lambda s: np.frombuffer(bytes.fromhex(s or ""), dtype=">u4")

    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([shared(read(x), read(y)) for x, y in zip(a, b, strict=True)], dtype="float64")
    return pandas_udf(of, "double")(a, b)


def text_anchors(text: Column) -> Column:
    """The anchors of each text in order, for finding where texts share a passage."""
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"position": int(p), "hash": int(h)} for p, h in zip(*anchors(t or ""), strict=True)])
    return pandas_udf(of, "array<struct<position:int,hash:long>>")(text)


def _compared(text: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
    rows = []
    for texts in zip(text, edited, following, strict=True):
        mine, after, other = (sketch(t or "") for t in texts)
        rows.append((_written(mine), _written(after), shared(mine, after), shared(mine, other)))
    return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version, and compare them with each other and with the next document.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next_text``, all
    taken whole; nulls count as empty. Rows stay as they are, repeated ones
    included, and other columns are ignored.
    """
    text_batches(versions.sparkSession)
    compared = pandas_udf(_compared, "fingerprint string, edited_fingerprint string, near_edited double, near_next double").asNondeterministic()
    rows = versions.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        compared("text", "edited", "next_text").alias("found"))
    return rows.select("doc_id", "n_chars", "edited_sha256", "found.*")
