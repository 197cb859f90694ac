"""Token counts that follow edits without encoding the whole text again.

A byte-pair encoder splits text into pre-tokens and encodes each by itself.
One always ends where white space follows something else, so a text can be
cut there into segments whose counts add up. Each document keeps a segment
tree of character and token counts. An edit encodes again only the segments
it touches, with the character on either side of it, and corrects the sums
above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.vocabulary import tokenizer_file

#: How the vocabulary's encoder splits text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a segment at least; one that edits have made this many times as long is cut up again.
SEGMENT, LONG = 256, 8

#: Where a pre-token is sure to end, whatever surrounds these two characters.
_CUT = re.compile(r"\S[ \n]")

TREE = "struct<chars:array<int>,tokens:array<int>>"

_encoders: dict[int, Callable[[str], int]] = {}


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text, for a file of base64 tokens and their ranks."""
    key = hash(ranks)
    if key not in _encoders:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        _encoders[key] = lambda text: len(encoding.encode_ordinary(text))
    return _encoders[key]


def segments(text: str) -> list[str]:
    """``text`` cut where pre-tokens end, into pieces of at least ``SEGMENT`` characters but for the last."""
    out, start = [], 0
    while len(text) - start > SEGMENT and (m := _CUT.search(text, start + SEGMENT - 1)):
        out.append(text[start : m.start() + 1])
        start = m.start() + 1
    return [*out, text[start:]]


class SegmentTree:
    """Character and token counts: row 1 holds the sums of all, rows 2n and 2n + 1 the parts of row n."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.leaves = sums, len(sums) // 2

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> SegmentTree:
        size = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2 * size, 2), dtype=np.int64)
        sums[size : size + len(leaves)] = leaves
        while size > 1:
            sums[size // 2 : size] = sums[size : 2 * size : 2] + sums[size + 1 : 2 * size : 2]
            size //= 2
        return cls(sums)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and the characters before that leaf."""
        row, before = 1, 0
        while row < self.leaves:
            row *= 2
            if position >= before + self.sums[row, 0]:
                before += self.sums[row, 0]
                row += 1
        return row - self.leaves, int(before)

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Put the new counts into leaf ``first``, empty those up to ``last``, and correct the sums above."""
        low, high = first + self.leaves, last + self.leaves
        self.sums[low : high + 1] = 0
        self.sums[low] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low : high + 1] = self.sums[2 * low : 2 * high + 1 : 2] + self.sums[2 * low + 1 : 2 * high + 2 : 2]

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[SegmentTree, str, int]:
        """Replace ``removed`` characters at ``start``; gives the tree, the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        after = text[:start] + inserted + text[end:]
        if not text:
            parts = segments(after)
            return SegmentTree.of([(len(p), count(p)) for p in parts]), after, len(after)
        first, begins = self.find(max(start - 1, 0))
        last, before_last = self.find(min(end, len(text) - 1))
        ends = before_last + int(self.sums[last + self.leaves, 0])
        piece = text[begins:start] + inserted + text[end:ends]
        if len(piece) <= LONG * SEGMENT:
            self.replace(first, last, len(piece), count(piece))
            return self, after, len(piece)
        leaves = [tuple(x) for x in self.sums[self.leaves :] if x[0]]
        earlier = int((self.sums[self.leaves : self.leaves + first, 0] > 0).sum())
        later = int((self.sums[self.leaves + last + 1 :, 0] > 0).sum())
        new = [(len(p), count(p)) for p in segments(piece)]
        return SegmentTree.of([*leaves[:earlier], *new, *(leaves[-later:] if later else [])]), after, len(piece)


def _frame(trees: Iterable[SegmentTree]) -> pd.DataFrame:
    sums = [t.sums.astype(np.int32) for t in trees]
    return pd.DataFrame({"chars": [s[:, 0] for s in sums], "tokens": [s[:, 1] for s in sums]}, dtype=object)


def with_token_trees(docs: DataFrame, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """Add ``tree``, the segment tree of ``text``, and ``n_tokens``; null texts count as empty.

    All other columns stay, but for those two names, which are replaced.
    """
    ranks = tokenizer_file(docs.sparkSession, vocabulary, folder)

    @pandas_udf(TREE)
    def build(text: pd.Series) -> pd.DataFrame:
        count = token_counter(ranks.value)
        return _frame(SegmentTree.of([(len(p), count(p)) for p in segments(t or "")]) for t in text)

    return docs.withColumn("tree", build.asNondeterministic()("text")).withColumn("n_tokens", F.get("tree.tokens", F.lit(1)))


def apply_edits(docs: DataFrame, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` in turn and bring ``text``, ``tree`` and ``n_tokens`` up to date.

    ``edits`` is an array of structs ``start``, ``removed`` and ``inserted``:
    each replaces ``removed`` characters at ``start`` of the text so far.
    Places outside the text mean its nearest end; null edits change nothing.
    ``encoded_chars`` tells how many characters had to be encoded.
    """
    ranks = tokenizer_file(docs.sparkSession, vocabulary, folder)

    @pandas_udf(f"text string, tree {TREE}, encoded_chars long")
    def edit(text: pd.Series, tree: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        count = token_counter(ranks.value)
        texts, trees, encoded = [], [], []
        for t, chars, tokens, changes in zip(text, tree["chars"], tree["tokens"], edits, strict=True):
            t, kept, total = t or "", SegmentTree(np.column_stack([chars, tokens]).astype(np.int64)), 0
            for e in changes if changes is not None else ():
                if e is not None:
                    kept, t, n = kept.edit(t, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", count)
                    total += n
            texts.append(t)
            trees.append(kept)
            encoded.append(total)
        frame = _frame(trees)
        return pd.DataFrame({"text": texts, "tree": frame.to_dict("records"), "encoded_chars": encoded})

    new = docs.withColumn("_edited", edit.asNondeterministic()("text", "tree", "edits"))
    return (new.withColumns({"text": F.col("_edited.text"), "tree": F.col("_edited.tree"), "encoded_chars": F.col("_edited.encoded_chars")})
            .withColumn("n_tokens", F.get("tree.tokens", F.lit(1))).drop("_edited"))
