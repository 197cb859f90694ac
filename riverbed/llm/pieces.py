"""Encoding text as SentencePiece ids, and back, with memory that does not grow with the text.

The encoder walks over the text and keeps, for each boundary it has reached,
the piece that ends there and where that piece began. In a byte-pair model
those two follow from the text up to the boundary: of the pieces that end
there, one alone may follow the piece before it, namely the one that merging
the two would leave as they are. A later piece can begin no further back than
the longest piece is long, so only that window of boundaries is alive. When
all paths back from it meet in one boundary, the ids up to there are final
and are given out, and the boundaries before it are forgotten.

Text between two boundaries that no piece can cross, such as a word, is
encoded by itself, and frequent words are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.vocabulary import tokenizer_file
from riverbed.sources.tables import read_table

#: How the model writes a space.
SPACE = "▁"

#: Stands for a space mark in the text itself; no word is empty.
MARK = ""

#: Words, and pairs of pieces, that one encoder remembers at most.
WORDS, PAIRS = 300_000, 100_000

#: Words up to this length are encoded side by side, those of so many characters of text at a time.
SHORT, CHARS = 32, 2_000_000

#: Boundaries between two looks for final ids.
STEP = 256

BASE = 0x9E3779B97F4A7C15  # of the hashes of words and pieces

_codecs: dict[int, PieceCodec] = {}


class PieceCodec:
    """Encoder and decoder of one byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(read.get_piece_size())
        self.byte_ids = [read.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if read.is_byte(i) or read.is_control(i) or read.is_unknown(i) or read.is_unused(i)}
        self.ids = {read.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {p: read.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.written = [b"" if i in special else read.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.written[i] = bytes([b])
        # By the last three characters of a text: how long the piece that ends there can be, longest first.
        found: dict[str, set[int]] = {}
        for p in self.ids:
            if len(p) > 2:
                found.setdefault(p[-3:], {1, 2}).add(len(p))
        self.lengths = {end: tuple(sorted(n, reverse=True)) for end, n in found.items()}
        # No piece crosses from another character to a space; where none holds a line break with others, it stands alone.
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that go on after a space")
        breaks = "" if any("\n" in p and len(p) > 1 for p in self.ids) else "\n"
        plain = "a-zA-ZÀ-ÿ"
        marks = "".join(m for m in ".,;:!?" if not any(re.search(f"[{plain}]{re.escape(m)}", p) for p in self.ids))
        self.word = re.compile(f"{SPACE}*[{plain}]++(?=[{SPACE}{marks}{breaks}]|\\Z)|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + "|\n" * bool(breaks))
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, list[str]] = {}
        self.table = PieceTable(self)

    def merged(self, text: str, until: int = 1) -> list[str]:
        """``text`` as the model merges it: the adjacent pieces with the best score first, the leftmost of equals.

        Stops when ``until`` pieces are left.
        """
        parts = list(text)
        while len(parts) > until:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.ids:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _halves(self, piece: str) -> list[str]:
        """The two pieces that merge into ``piece``; itself for one character."""
        found = self.halves.get(piece)
        if found is None:
            found = self.halves[piece] = self.merged(piece, 2)
        return found

    def _follows(self, a: str, b: str) -> bool:
        """Whether merging leaves ``a`` and ``b`` as they are.

        It does unless some end of ``a`` and start of ``b``, while both still
        stood by themselves, had a better score together than the merges that
        took them in. Those moments are gone through backwards: the piece
        merged last is taken apart first.
        """
        found = self.pairs.get((a, b))
        if found is not None:
            return found
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        score, x, y, taken = self.scores.get, a, b, (-np.inf, 0)
        while True:
            # A merge across the border stands to the right of merges in ``a`` and to the left of those in ``b``.
            if x + y in self.ids and (self.scores[x + y], 0) > taken:
                found = False
                break
            last_x = score(x, -np.inf) if len(x) > 1 else np.inf
            last_y = score(y, -np.inf) if len(y) > 1 else np.inf
            if last_x == last_y == np.inf:
                found = True
                break
            if last_y <= last_x:
                taken, y = (last_y, -1), self._halves(y)[0]
            else:
                taken, x = (last_x, 1), self._halves(x)[-1]
        self.pairs[a, b] = found
        return found

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each given out as soon as nothing that follows can change it."""
        ids, longest, lengths, short, pairs, follows = self.ids, self.longest, self.lengths, (2, 1), self.pairs, self._follows
        begun, ends, done = [0], [""], 0  # by boundary, from ``done`` on: where the piece that ends there began, and the piece
        for j in range(1, len(text) + 1):
            for n in lengths.get(text[max(j - 3, done) : j], short):
                i = j - n
                if i < done:
                    continue
                piece = text[i:j]
                if n == 1 or piece in ids:
                    before = ends[i - done]
                    if not before or pairs.get((before, piece)) or follows(before, piece):
                        begun.append(i)
                        ends.append(piece)
                        break
            else:
                raise ValueError("the model's merges do not lead to its own pieces")
            if j == len(text) or (j - done) % STEP == 0:
                alive = {j} if j == len(text) else set(range(max(done, j - longest + 1), j + 1))
                while len(alive) > 1:  # go back from the last boundary until all paths have met
                    alive.add(begun[max(alive) - done])
                    alive.remove(max(alive))
                meet = at = alive.pop()
                path = []
                while at > done:
                    path.append(ends[at - done])
                    at = begun[at - done]
                yield from reversed(path)
                # The piece before the meeting point still decides what may follow it.
                begun, ends, done = begun[meet - done :], ends[meet - done :], meet

    def _ids(self, word: str) -> bytes:
        found = array("i")
        for piece in self.stream(word):
            i = self.ids.get(piece)
            found.extend([i] if i is not None else [self.byte_ids[b] for b in piece.encode()])
        return found.tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``; of earlier ones, those used lately stay."""
        new = words - self.words.keys()
        if len(self.words) + len(new) > WORDS:
            self.words, self.older, new = {}, self.words, words
        known = {w: self.older[w] for w in new if w in self.older}
        plain = [w for w in new if w not in known and self.table.letters.issuperset(w)]
        self.words.update(known)
        self.words.update(zip(plain, self.table.encode(plain), strict=True))
        self.words.update((w, self._ids(w)) for w in new if w not in self.words)

    def _split(self, text: str) -> list[str]:
        """``text`` cut where no piece can cross. A space mark of its own becomes ``MARK``."""
        head, *rest = text.split(SPACE)
        out = self.word.findall(SPACE + head.replace(" ", SPACE)) if text else []
        for part in rest:
            out += [MARK, *self.word.findall(part.replace(" ", SPACE))]
        return out

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; characters without a piece become their UTF-8 bytes, and so does the space mark itself."""
        out, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= CHARS):
                size += len(texts[end])
                end += 1
            split = [self._split(t) for t in texts[start:end]]
            words = {w for t in split for w in t}
            self._learn({w for w in words if 0 < len(w) <= SHORT})
            long = {w: self._ids(w) for w in words if len(w) > SHORT}
            long[MARK] = array("i", [self.byte_ids[b] for b in SPACE.encode()]).tobytes()
            get = self.words.get
            out += [np.frombuffer(b"".join([get(w) or long[w] for w in t]), dtype=np.int32) for t in split]
            start = end
        return out

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join([self.written[i] for i in ids.tolist()]).decode(errors="replace")[1:]


class PieceTable:
    """The pieces of a model as arrays, to walk over many short words side by side."""

    def __init__(self, codec: PieceCodec):
        self.letters = {p for p in codec.ids if len(p) == 1}
        pieces = list(codec.ids)
        place = {p: n for n, p in enumerate(pieces)}
        halves = [codec.merged(p, 2) for p in pieces]
        self.ids = np.array([codec.ids[p] for p in pieces], dtype=np.int32)
        self.lengths = np.array([len(p) for p in pieces])
        self.scores = np.array([codec.scores[p] if len(p) > 1 else np.inf for p in pieces])
        self.left = np.array([place.get(h[0], 0) for h in halves])
        self.right = np.array([place.get(h[-1], 0) for h in halves])
        self.tried = sorted(range(1, codec.longest + 1), key=lambda n: (abs(n - 3) if n > 1 else 1.5))  # likely lengths first: one alone fits
        self.powers = np.array([pow(BASE, n, 1 << 64) for n in range(SHORT + 1)], dtype=np.uint64)
        self.hashes = np.array([self._hashes([p])[0, -1] for p in pieces], dtype=np.uint64)
        # Two tables of places by different bits of the hash; the second has what finds its place in the first one taken.
        self.first, self.second = (np.full(1 << 20, -1, dtype=np.int32) for _ in range(2))
        every = np.arange(len(pieces))
        self.first[self.hashes >> np.uint64(44)] = every
        rest = every[self.first[self.hashes >> np.uint64(44)] != every]
        self.second[self.hashes[rest] >> np.uint64(24) & np.uint64(0xFFFFF)] = rest
        if (self.second[self.hashes[rest] >> np.uint64(24) & np.uint64(0xFFFFF)] != rest).any():
            raise ValueError("two pieces share both places")

    def _hashes(self, words: list[str]) -> np.ndarray:
        """A row for each word: the hash of its first 0, 1, 2 and more characters."""
        width = max(map(len, words))
        codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), dtype="<u4").reshape(-1, width)
        out = np.zeros((len(words), width + 1), dtype=np.uint64)
        for j in range(width):
            out[:, j + 1] = out[:, j] * np.uint64(BASE) + (codes[:, j] + np.uint64(1)) * np.uint64(BASE >> 3 | 1)
        return out

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        out = self.first[hashes >> np.uint64(44)]
        at = np.flatnonzero(out >= 0)
        wrong = at[self.hashes[out[at]] != hashes[at]]
        other = self.second[hashes[wrong] >> np.uint64(24) & np.uint64(0xFFFFF)]
        out[wrong] = np.where((other >= 0) & (self.hashes[other] == hashes[wrong]), other, -1)
        return out

    def _follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``PieceCodec._follows`` for many pairs."""
        good = np.ones(len(a), dtype=bool)
        rows, x, y = np.arange(len(a)), a, b
        taken, side = np.full(len(a), -np.inf), np.zeros(len(a))
        while len(rows):
            joint = self._find(self.hashes[x] * self.powers[self.lengths[y]] + self.hashes[y])
            score = np.where(joint >= 0, self.scores[joint], -np.inf)
            bad = (joint >= 0) & ((score > taken) | ((score == taken) & (side < 0)))
            good[rows[bad]] = False
            go = ~bad & ~((self.lengths[x] == 1) & (self.lengths[y] == 1))
            rows, x, y = rows[go], x[go], y[go]
            last_x, last_y = self.scores[x], self.scores[y]
            second = last_y <= last_x
            taken, side = np.where(second, last_y, last_x), np.where(second, -1, 1)
            x, y = np.where(second, x, self.right[x]), np.where(second, self.left[y], y)
        return good

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of words of known characters, as bytes: the walk of ``PieceCodec.stream``, one boundary of all words at a time."""
        if not words:
            return []
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in order])
        sums = np.ascontiguousarray(self._hashes([words[i] for i in order]).T)  # a row for each boundary
        ends = np.full(sums.shape, -1, dtype=np.int32)
        for j in range(1, len(sums)):
            rows = np.arange(np.searchsorted(-sizes, -j, side="right"))
            for n in (n for n in self.tried if n <= j):
                if not len(rows):
                    break
                piece = self._find(sums[j, rows] - sums[j - n, rows] * self.powers[n])
                at = np.flatnonzero(piece >= 0)
                if n < j:
                    at = at[self._follow(ends[j - n, rows[at]], piece[at])]
                ends[j, rows[at]] = piece[at]
                left = np.ones(len(rows), dtype=bool)
                left[at] = False
                rows = rows[left]
        path, at, every = [], sizes.copy(), np.arange(len(words))
        while at.any():
            piece = ends[at, every]
            path.append(np.where(at > 0, self.ids[piece], -1))
            at = np.where(at > 0, at - self.lengths[piece], 0)
        back = np.ascontiguousarray(np.column_stack(path[::-1]), dtype=np.int32)
        blank, raw, width = (back < 0).sum(1).tolist(), back.tobytes(), 4 * back.shape[1]
        out = [b""] * len(words)
        for n, i in enumerate(order):
            out[i] = raw[n * width + 4 * blank[n] : (n + 1) * width]
        return out


def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model file; each process makes it once."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_pieces(spark: SparkSession, text: Column, model: str = "piece_bpe_32k.model", folder: str | None = None) -> Column:
    """The ids of each text; a null or empty one has none."""
    file = tokenizer_file(spark, model, folder)

    def encode(texts: pd.Series) -> pd.Series:
        codec = piece_codec(file.value)
        return pd.Series(codec.encode_all([t or "" for t in texts]), dtype=object)
    return pandas_udf(encode, "array<int>").asNondeterministic()(text)


def decode_pieces(spark: SparkSession, ids: Column, model: str = "piece_bpe_32k.model", folder: str | None = None) -> Column:
    """The text of each row of ids; null ids give an empty text."""
    file = tokenizer_file(spark, model, folder)

    def decode(rows: pd.Series) -> pd.Series:
        codec = piece_codec(file.value)
        return rows.map(lambda r: "" if r is None or not len(r) else codec.decode(r))
    return pandas_udf(decode, "string").asNondeterministic()(ids)


def encoded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``restored`` (whether the ids decode to the same text) of every document.

    Null texts count as empty, repeated rows stay repeated, and other columns are ignored.
    """
    file = tokenizer_file(spark, "piece_bpe_32k.model")

    def both(texts: pd.Series) -> pd.DataFrame:
        codec = piece_codec(file.value)
        texts = [t or "" for t in texts]
        ids = codec.encode_all(texts)
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]})

    coded = docs.select("doc_id", pandas_udf(both, "ids array<int>, restored boolean").asNondeterministic()("text").alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_ids"), "coded.restored")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encoded_documents(spark, read_table(spark, sf_dir, "documents"))
