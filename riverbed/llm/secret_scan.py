"""Secrets in texts: known patterns, and strings that a tokenizer cannot make much of.

A byte-pair vocabulary holds what texts are made of, so a token of prose or
program code stands for several characters. A random string has next to none of
its parts in the vocabulary and falls apart into tokens of one or two characters.
Such strings are reported unless they are known to be harmless: digests, UUIDs,
numbers, and identifiers, which are made up of words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.token_counts import token_counter
from riverbed.llm.vocabulary import tokenizer_file
from riverbed.sources.tables import read_table

#: Strings with fewer characters per token than this are random. Random letters and digits have 1.2 to 1.7, words over 2.
CHARS_PER_TOKEN = 1.85

#: Kinds of secrets that have a pattern, each with the group that must have a certain length and that length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

#: What may be a random string: an unbroken run of the characters of keys and encoded bytes.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Digests (MD5, SHA-1, SHA-2), UUIDs, and plain numbers, dates and times.
_KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9TZ+/_=-]+)", re.IGNORECASE)

#: A word or number inside an identifier, and how many characters of it there must be for each.
_PART, PART_CHARS = re.compile(r"[A-Z]*[a-z]+|[A-Z]+|[0-9]+"), 3


def is_random(string: str, count: Callable[[str], int]) -> bool:
    """Whether ``string`` has few characters per token and is no known digest, number or identifier."""
    if _KNOWN.fullmatch(string) or len(string) >= PART_CHARS * len(_PART.findall(string)):
        return False
    return len(string) < CHARS_PER_TOKEN * count(string)


def secret_spans(text: str, count: Callable[[str], int]) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each secret; random strings inside a match of a pattern are not given again."""
    covered = []
    for kind, (pattern, group, least) in PATTERNS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                covered.append(m.span())
                yield *m.span(), kind
    covered.sort()
    at, reach = 0, 0
    for m in _RUN.finditer(text):
        while at < len(covered) and covered[at][0] <= m.start():
            reach = max(reach, covered[at][1])
            at += 1
        if reach < m.end() and is_random(m.group(), count):
            yield *m.span(), "random"


def with_secrets(docs: DataFrame, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """Add ``secrets`` to ``docs``: structs of ``start``, ``end`` (exclusive, in code points) and ``kind``.

    They are in order of ``start``, then of kind: ``assign``, ``access``, ``hex``,
    ``random``. A null or empty text has none. All other columns stay, but
    for one that is called ``secrets``, which is replaced; an empty table stays empty.
    """
    ranks = tokenizer_file(docs.sparkSession, vocabulary, folder)
    order = {kind: i for i, kind in enumerate([*PATTERNS, "random"])}

    @pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(text: pd.Series) -> pd.Series:
        count = token_counter(ranks.value)
        found = (sorted(secret_spans(t or "", count), key=lambda s: (s[0], order[s[2]])) for t in text)
        return pd.Series([[{"start": a, "end": b, "kind": kind} for a, b, kind in spans] for spans in found], dtype=object)

    return docs.withColumn("secrets", scan.asNondeterministic()("text"))


def joined_spans(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many secrets of each pattern, a digest of their places, and all spans."""
    found = with_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[number(kind) for kind in PATTERNS], F.sha2(joined_spans(by_pattern), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"), number("random"))
