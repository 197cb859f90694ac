"""Clusters and codes of vectors against plain Python, and the scan for secrets. All texts and credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import centroids, secret_scan, vector_codes
from riverbed.llm.vectors import LARGEST


def _embeddings(spark, folder, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({"v": F.lit("clash"), "cluster": F.lit(7)})
    df.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _rows(dims=64):
    r = random.Random(5)
    middles = [[r.gauss(0, 0.2) for _ in range(dims)] for _ in range(5)]
    rows = [(i, [m + r.gauss(0, 0.05) for m in middles[i % 5]], [None, 1, 2][min(i % 7, 2)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1], 2) for i in range(60)]  # repeated vectors
    rows += [(2000, None, 1), (2001, [float("nan")] * dims, 1), (2002, [None] * dims, 1), (2003, [float("-inf")] + [0.0] * (dims - 1), 1)]
    return rows


def _whole(rows):
    """``vec_id`` and ``label`` to 1,024ths, rounded down, of vectors whose components are all finite."""
    return [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int), label) for i, v, label in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]


def _nearest(v, middles):
    return min((int(((v - m) ** 2).sum()), n) for n, m in enumerate(middles))


def test_clusters_equal_brute_force(spark, tmp_path):
    rows = [*_rows(), (3000, [1.0] * 63, 1), (3001, [], 1)]
    kept = [(i, v) for i, v, _ in _whole(rows) if len(v) == 64]
    first = sorted(kept, key=lambda x: hashlib.sha256(f"3:{x[0]}".encode()).hexdigest())[:8]
    middles = [v for _, v in first]
    for _ in range(10):
        groups = defaultdict(list)
        for _, v in kept:
            groups[_nearest(v, middles)[1]].append(v)
        middles = [sum(groups[n]) // len(groups[n]) if groups[n] else m for n, m in enumerate(middles)]
    near = {i: _nearest(v, middles) for i, v in kept}
    inertia = [sum(d for d, n in near.values() if n == c) for c in range(8)]
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    want = {(i, c, d, inertia[c], sum(inertia), digest[c]) for i, (d, c) in near.items()}
    got = centroids.embedding_clusters(spark, _embeddings(spark, tmp_path, rows)).collect()
    assert len(got) == len(kept) and {tuple(r) for r in got} == want


def test_progressive_search_keeps_ties_and_large_values():
    r = np.random.default_rng(1)
    walsh = centroids.walsh_matrix(16)
    assert (walsh @ walsh.T == 16 * np.eye(16)).all()
    for widest in (2, 50, LARGEST - 1):
        x, middles = r.integers(-widest, widest, (300, 16)), r.integers(-widest, widest, (9, 16))
        middles[7] = middles[2]
        near, distance = centroids.nearest_centroids(x @ walsh.T, middles @ walsh.T)
        assert [(d, n) for d, n in zip(distance.tolist(), near.tolist())] == [_nearest(v, middles) for v in x]


def test_vector_codes_equal_brute_force(spark, tmp_path):
    rows = _rows()
    kept = sorted(_whole(rows), key=lambda x: x[0])
    parts = [[v[p * 16 : p * 16 + 16] for _, v, _ in kept] for p in range(4)]
    books = [part[:256] for part in parts]
    for _ in range(4):
        for p, part in enumerate(parts):
            groups = defaultdict(list)
            for v in part:
                groups[_nearest(v, books[p])[1]].append(v)
            books[p] = [sum(groups[n]) // len(groups[n]) if groups[n] else m for n, m in enumerate(books[p])]
    found = [[_nearest(v, books[p]) for v in part] for p, part in enumerate(parts)]
    code = ["".join(f"{part[i][1]:02x}" for part in found) for i in range(len(kept))]
    error = [sum(part[i][0] for part in found) for i in range(len(kept))]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = {(i, c, e, by_label[label], digest) for (i, _, label), c, e in zip(kept, code, error)}
    got = vector_codes.embedding_codes(spark, _embeddings(spark, tmp_path, rows)).collect()
    assert len(got) == len(kept) and {tuple(r) for r in got} == want


def test_odd_vectors(spark):
    schema = "vec_id long, v array<long>, label int"
    empty, rows = spark.createDataFrame([], schema), [(None, [1] * 4, None), (None, [1] * 4, None), (1, [5], 1), (2, [], 1), (3, [1, 2, 3, 4, 5], None)]
    assert centroids.clusters(empty).count() == vector_codes.vector_codes(empty).count() == 0
    coded = vector_codes.vector_codes(spark.createDataFrame(rows, schema), rounds=1).collect()
    assert len(coded) == 5 and {r.error for r in coded} == {0} == {r.label_error for r in coded}
    clustered = centroids.clusters(spark.createDataFrame(rows[:3], schema), dims=4).collect()
    assert len(clustered) == 3 and {r.distance for r in clustered} == {0}
    with pytest.raises(Exception, match="64 bits"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [LARGEST], 1)], schema))


KEY = "tG7kPz9QwX2mLr5VbN8sYc3H"  # made up


def _secrets(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit("clash"))
    return [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secret_scan.with_secrets(docs).orderBy("doc_id").collect()]


def test_secrets_by_pattern_and_by_tokens(spark):
    texts = [None, "", "é🎉 Password: 'abcdefghijkl' and", "passwd = short, api-key=abcdefghijklmnop", "token: secret: abcdefghijklmnop", "AKIAABCDEFGHIJKLMN AKIA12",
             f"key {KEY}, {KEY}\n", "id 550e8400-e29b-41d4-a716-446655440000 2024-01-15T10-30-00 D41D8CD98F00B204E9800998ECF8427E",
             "getUserAccountById SPARK_SQL_SHUFFLE_PARTITIONS org/apache/hadoop/mapreduce Donaudampfschifffahrtsgesellschaft x86_64-linux-gnu-gcc-12",
             "sum d41d8cd98f00b204e9800998ecf8427e", f"secret={KEY}", "ſecret=abcdefghijklmnop", "word " * 20_000 + KEY, "A" * 100_000]
    assert _secrets(spark, texts) == [
        [], [], [("assign", "Password: 'abcdefghijkl")], [], [], [("access", "AKIAABCDEFGHIJKLMN")], [("random", KEY)] * 2, [], [],
        [("hex", "d41d8cd98f00b204e9800998ecf8427e")], [("assign", f"secret={KEY}")], [], [("random", KEY)], []]


def test_random_strings_are_told_from_words(spark):
    r = random.Random(2)
    keys = ["".join(r.choices(string.ascii_letters + string.digits, k=32)) for _ in range(400)]
    words = ["".join(r.choices(["an", "the", "tion", "er", "ing", "ver", "keit", "lich", "ou", "re"], k=8)) for _ in range(400)]
    found = _secrets(spark, keys + words)
    assert sum(map(len, found[:400])) > 360 and sum(map(len, found[400:])) == 0


def test_document_secrets_count_by_pattern(spark, tmp_path):
    text = f"token = \"{'0f' * 20}\" AKIAABCDEFGHIJKLMN {KEY}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = secret_scan.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    spans = [f"{kind}:{m.start()}:{m.end()}" for kind, m in (("assign", re.search('token = "[0-9a-f]+', text)), ("hex", re.search("[0-9a-f]{40}", text)),
                                                            ("access", re.search("AKIA[A-Z]+", text)), ("random", re.search(KEY, text)))]
    assert tuple(one)[1:6] == (1, 1, 1, hashlib.sha256(",".join(spans[:3]).encode()).hexdigest(), ",".join(spans))
    assert tuple(two)[1:6] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
