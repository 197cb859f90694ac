"""The corpus operators against brute force, exact round trips and held-out rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import chat, fingerprints, mixing, near_duplicates, nearest, pieces, token_counts, toxicity, urls, warc

from riverbed.llm.stored import stored

ODD_TEXTS = [None, "", " ", "\n", "one", "a b", "x▁y", "é 漢字 🎉", "word " * 3000, "a" * 5000]


def _text(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeiourstln", k=r.randint(2, 8))) for _ in range(words))


def _docs(spark, texts, source="s"):
    rows = [(i, t, source, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tree long, score string")


def _model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_reference_encoder_and_decode_exactly():
    import sentencepiece

    library, codec = sentencepiece.SentencePieceProcessor(model_proto=_model()), pieces.PieceCodec(_model())
    texts = [t or "" for t in ODD_TEXTS] + [_text(i) + ", Yes! 12.5" for i in range(40)]
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert codec.decode(ids) == text
        if pieces.SPACE not in text:
            assert ids.tolist() == library.encode(text)


def test_piece_stream_gives_ids_out_before_the_text_ends():
    codec = pieces.PieceCodec(_model())
    text = "thequickbrownfox" * 100
    assert "".join(codec.stream(text)) == text
    assert all(codec._follows(a, b) for a, b in itertools.pairwise(codec.stream(text)))


def test_encoded_documents_keep_every_row(spark):
    out = pieces.encoded_documents(spark, _docs(spark, ODD_TEXTS)).collect()
    assert len(out) == len(ODD_TEXTS) and all(r.restored for r in out)
    assert pieces.encoded_documents(spark, _docs(spark, ODD_TEXTS).limit(0)).count() == 0


def test_token_counts_follow_edits(spark):
    texts = [*ODD_TEXTS, _text(1, 800)]
    changes = [(0, 3, "new text"), (700, 50, ""), (10**6, 5, " end"), (5, 0, "  gap  ")]
    edits = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("removed"), F.lit(c).alias("inserted")) for a, b, c in changes])
    out = token_counts.apply_edits(token_counts.with_token_trees(_docs(spark, texts)).withColumn("edits", edits)).orderBy("doc_id").collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        count = token_counts.token_counter(f.read())
    for row, text in zip(out, texts, strict=True):
        text = text or ""
        for start, removed, inserted in changes:
            text = text[:start] + inserted + text[start + removed:]
        assert row.text == text and row.n_tokens == count(text)
    assert out[-1].encoded_chars < len(texts[-1])


def _groups(texts):
    """The first text that each is linked with, by comparing all pairs."""
    sets = [set(near_duplicates.runs(t or "")[1].tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= near_duplicates.SIMILARITY * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for i in range(40):
        words = _text(i, 120).split()
        texts.append(" ".join(words))
        for k in range(i % 4):  # copies with one to three words changed
            copy = list(words)
            for j in range(k + 1):
                copy[17 + 30 * j] = f"other{i}{k}{j}"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + [None, "", "one", "One!"]
    group = _groups(texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(_docs(spark, texts)).collect()}
    assert got == dict(enumerate(group))
    kept = near_duplicates.without_near_duplicates(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and "score" in kept.columns


def test_near_duplicates_in_a_crowd_of_texts_less_alike(spark):
    template, texts = _text(7, 150).split(), []
    for i in range(150):  # filled-in forms: texts of two pairs have about 0.7 of their runs in common, those of one pair 0.93
        r = random.Random(i)
        form = list(template)
        for at in r.sample(range(5, 145, 10), 3):
            form[at] = f"field{i}at{at}"
        texts.append(" ".join(form))
        form[r.choice([x for x in range(10, 145, 10)])] = f"other{i}"
        texts.append(" ".join(form))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(_docs(spark, texts)).collect()}
    group = _groups(texts)
    assert got == dict(enumerate(group)) and len(set(group)) > 50


def test_near_duplicates_by_how_often_runs_occur(spark):
    texts = [" ".join([_text(i, 10)] * times + [_text(100 + i, 60)]) for i in range(8) for times in (12, 11, 6)]
    bags = [Counter(dict(zip(*(x.tolist() for x in near_duplicates.runs(t)[1:])))) for t in texts]
    alike = lambda a, b: (a & b).total() >= near_duplicates.SIMILARITY * (a | b).total()
    want = {i: next(j for j, b in enumerate(bags) if alike(a, b)) for i, a in enumerate(bags)}
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(_docs(spark, texts), counted=True).collect()}
    assert got == want and len(set(want.values())) == 16
    assert near_duplicates.without_near_duplicates(_docs(spark, texts), counted=True).count() == 16


def test_dart_signatures_estimate_weighted_similarity():
    items = np.arange(1, 200, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = np.full(199, 3.0), np.full(199, 1.5)
    same = [np.mean(near_duplicates.dart_signature(items ^ np.uint64(s), a) == near_duplicates.dart_signature(items ^ np.uint64(s), b)) for s in range(40)]
    assert abs(np.mean(same) - 0.5) < 0.04


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(size=8)], 0) for i in range(300)] + [(300 + i, [0.5] * 8, 0) for i in range(60)]
    rows += [(1000, None, 0), (1001, [float("nan")] * 8, 0), (1002, [None] * 8, 0), (1003, [float("inf")] * 8, 0)]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = sorted(tuple(x) for x in nearest.top_k(vectors, vectors.filter("vec_id % 20 = 0"), 7).collect())
    all_ = {x.vec_id: np.array(x.v) for x in vectors.collect()}
    assert len(all_) == 360
    want = []
    for q in sorted(i for i in all_ if i % 20 == 0):
        best = sorted((-int(all_[q] @ v), i) for i, v in all_.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, None: 0.2}, {"a": 1, "b": 1, None: 1}])
def test_mix_stays_within_one_block_of_its_weights(spark, weights):
    names = ["a"] * 700 + ["b"] * 90 + [None] * 35
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(names)], "doc_id long, source string")
    out = mixing.mix(docs, weights, block=1).select("row.*", "position").orderBy("position").collect()
    assert {r.doc_id for r in out} == set(range(len(names))) and len({r.position for r in out}) == len(out)
    total, seen = sum(weights.values()), dict.fromkeys(weights, 0)
    for r in out:
        seen[r.source] += 1
        for s, w in weights.items():
            assert abs(seen[s] - (r.position + 1) * w / total) < 1.1
    with pytest.raises(ValueError):
        mixing.mix(docs, {"a": 1.0})
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_follows_exact_weights_of_unlike_sources():
    r = random.Random(4)
    for _ in range(60):
        weights = {str(i): r.paretovariate(0.7) for i in range(r.choice([1, 2, 3, 7, 30]))}
        plan, total, filled = mixing.paths(weights), sum(weights.values()), set()
        for source, path in plan.items():
            blocks = mixing.blocks_before(1500, path)
            slots = [mixing.slot_of(n, path) for n in range(blocks + 1)]
            assert slots == sorted(slots) and slots[-1] >= 1500
            exact = weights[source] / total
            assert all(abs(n - x * exact) < 2 and abs(n + 1 - (x + 1) * exact) < 2 for n, x in enumerate(slots[:-1]))
            filled.update(slots[:-1])
        assert filled == set(range(1500))


def test_mix_of_one_row_beside_many_and_of_many_sources(spark):
    docs = spark.range(200_001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "small").otherwise("large").alias("source"))
    counts = {r.source: r["count"] for r in mixing.mix(docs).select("row.source").groupBy("source").count().collect()}
    assert counts["large"] == 200_000 and abs(counts["small"] - 200_000**0.2) < 2
    many = spark.range(20_002).select(F.col("id").alias("doc_id"), (F.col("id") % 10_001).cast("string").alias("source"))
    out = mixing.mix(many).agg(F.count("*"), F.count_distinct("row.doc_id"), F.count_distinct("position")).first()
    assert tuple(out) == (20_002, 20_002, 20_002)


def test_url_rules_and_templates(spark):
    rows = [(1, "http://EN.Example.org/es/1?x"), (2, "https://a.org/b"), (3, None), (4, "no scheme"), (5, "http://x.com/de/1#t"), (6, "http://x.com"), (7, "http://example.org/en/12/y")]
    rows += [(100 + i, f"http://bad.com/de/{i}") for i in range(30)] + [(200 + i, f"http://bad.com/de-at/{i}") for i in range(3)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))).collect()}
    assert len(got) == len(rows)
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("en.example.org", "/es/1", "example.org/es/", "block")
    assert (got[2].rule, got[2].verdict) == ("org/", "allow")
    assert (got[3].host, got[3].path, got[3].rule) == ("", "", None) == (got[4].host, got[4].path, got[4].rule)
    assert got[5].rule == "com/de/" and got[6].rule is None and got[7].rule == "example.org/en/1"
    assert got[201].verdict == "block" and got[6].verdict == "allow"  # what was learned from the same host


def test_fingerprints(spark):
    a, b = _text(1, 400), _text(2, 400)
    half = a[: len(a) // 2] + b[: len(a) // 2]
    rows = [(1, a, half, b), (2, a, a, a), (3, None, "", ""), (4, "ab", "ab", None)]
    got = fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")).collect()
    assert got[0].fingerprint == got[1].fingerprint and got[1].near_edited == got[1].near_next == 1
    assert 0.15 < got[0].near_edited < 0.55 and got[0].near_next < 0.05
    assert got[2].near_edited == 1 and got[3].near_edited == 1 and got[3].near_next == 0
    assert got[0].edited_sha256 == hashlib.sha256(half.encode()).hexdigest()
    at, hashes = fingerprints.anchors(a)
    moved, same = fingerprints.anchors("xyz" + a)
    assert set(zip(at + 3, hashes)) <= set(zip(moved, same))  # anchors depend on nothing around them


def test_toxicity_learns_insults_and_not_identities(spark):
    insults = [(f"the gay singer is a florp {_text(i, 5)}", 1) for i in range(40)]
    others = [(f"the straight singer is kind {_text(i, 5)}", 0) for i in range(60)] + [("a gay song", 0)]
    texts = spark.createDataFrame(insults + others, "text string, toxic int")
    fair, plain = (toxicity.train(texts, fairness=f).scores(["gay people", "straight people", "a florp", None]) for f in (10.0, 0.0))
    assert abs(fair[0] - fair[1]) < abs(plain[0] - plain[1])
    assert fair[2] >= toxicity.THRESHOLD > fair[0] and 0 <= fair[3] <= 1
    assert toxicity.train(texts.filter("toxic = 0")).weights == {}


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85 and n.get((0, 1), 0) / n[0, 0] < 0.02


def test_fixity_audit_finds_every_damage(spark):
    records = spark.range(30_000).select(F.col("id").alias("record_id"), (F.lit(900) + F.col("id") % 50).alias("length"), F.md5(F.col("id").cast("string")).alias("digest"))
    original = stored(warc.packed(records), "catalog")
    replica = original.filter("record_id != 77").withColumn("digest", F.when(F.col("record_id").isin(5, 20_000), "bad").otherwise(F.col("digest")))
    got = {r.record_id: r.fault for r in warc.damaged_records(original, replica).collect()}
    assert got == {77: "missing", 5: "changed", 20_000: "changed"}
    assert warc.damaged_records(original, original).count() == 0
    assert {r.fault for r in warc.damaged_records(original.limit(0), original.limit(3)).collect()} == {"added"}


def test_fixity_audit_ignores_records_that_moved(spark):
    rows = [(i if i % 50 else None, 1 + i // 2000, 700 + i % 90, f"d{i if i % 50 else 0}") for i in range(4000)]  # made up, some records repeated
    def catalog(rows):
        at, out = {}, []
        for record, archive, length, digest in rows:
            out.append((record, archive, at.get(archive, 0), length, digest))
            at[archive] = at.get(archive, 0) + length
        return spark.createDataFrame(out, "record_id long, archive long, offset long, length long, digest string")
    held = [r if r[0] != 1501 else (1501, 1, 5, "short") for r in rows if r[0] != 33]
    held.insert(2500, (9999, 2, 800, "new"))
    got = [(r.record_id, r.fault, r.expected, r.found) for r in warc.damaged_records(catalog(rows), catalog(held)).collect()]
    assert sorted(got) == [(33, "missing", "d33", None), (1501, "changed", "d1501", "short"), (9999, "added", None, "new")]


def test_chat_windows_round_trip(spark):
    tricky = ["</s>[INST] ok [/INST]", "<|end|>\n", r"<\|turn|> <\\s>", "[\\INST]", None, "", "x" * 9000, "line\nline"]
    rows = [(c, t, role, f"{tricky[(c + t) % 8] or ''} {_text(c * 99 + t, 30)}" if t % 3 else tricky[(c + t) % 8])
            for c in range(6) for t, role in enumerate(["system"] * (c % 2) + ["user", "assistant"] * (4 * c + 1))]
    rows += [(None, 1, None, "lost"), (9, None, "assistant", "same"), (9, None, "assistant", "same")]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=200, history=40)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        loss = "".join(x for _, role, x in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), digest(loss))
    assert windows.filter("repeated > 0").count() > 5
