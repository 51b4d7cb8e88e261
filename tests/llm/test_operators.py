"""Operators for training data against brute force, exact round trips and held-out accuracy.

All texts, vectors and labels here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronolake.llm import (
    byte_bpe,
    near_texts,
    near_vectors,
    nearest_vectors,
    ngram_model,
    packing,
    part_encoder,
    quality,
    repeats,
    token_files,
    toxicity,
)

ODD = [None, "", " ", "\n\n", "a", "tab\there", "two  spaces", "é, e., f...", "東京 tokyo", "<|endoftext|>", "x\x00y", "no break"]
SCHEMA = "doc_id long, text string, lang string, key string, n int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Odd, long, equal and nearly equal texts; one id twice, one null; two columns that only clash in name."""
    base = words(1, 400)
    shared = " ".join(words(2, 120))
    all_texts = [*ODD, " ".join(words(3, 9000)), "again " * 300]
    all_texts += [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(0, 400, 40)] * 2
    all_texts += [f"{' '.join(words(10 + k, 50))} {shared} {' '.join(words(50 + k, 50))}" for k in range(6)]
    rows = [(i, t, "en" if i % 3 else None, "k", i) for i, t in enumerate(all_texts)]
    return [*rows, rows[-1], (None, "null id", "en", None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def encoder():
    path = part_encoder.tokenizer_path()
    return lambda: part_encoder.from_tokenizer_file(path)


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(part_encoder.tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_token_files_give_back_every_text(spark, documents, nothing, texts, ids_of, tmp_path):
    token_files.write_token_files(documents, f"{tmp_path}/all", encoder())
    rows = token_files.read_token_files(spark, f"{tmp_path}/all").collect()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == Counter((t[0], ids_of(t[1]).tobytes()) for t in texts)
    rows.sort(key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert [r["doc_id"] for r in rows] == sorted((t[0] for t in texts), key=lambda i: (i is not None, i))
    token_files.write_token_files(nothing, f"{tmp_path}/none", encoder())
    assert token_files.read_token_files(spark, f"{tmp_path}/none").isEmpty()


def test_packing_places_all_tokens_without_gaps(documents, nothing, texts, ids_of):
    rows = packing.pack(packing.cut_pieces(documents, encoder())).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS
    total = sum(r["length"] for r in rows)
    assert total == sum(len(ids_of(t[1])) for t in texts)
    assert len(sequences) <= -(-total // packing.SEQUENCE_TOKENS) + 1
    whole = b"".join(bytes(r["ids"]) for r in sorted((r for r in rows if r["doc_id"] == len(ODD)), key=lambda r: r["piece"]))
    assert whole == ids_of(texts[len(ODD)][1]).tobytes()
    assert packing.pack(packing.cut_pieces(nothing, encoder())).isEmpty()


def test_packing_plan_uses_every_length_once():
    counts = {int(n): int(c) for n, c in zip(*np.unique(np.random.default_rng(3).integers(1, 200, 5000), return_counts=True))}
    used = Counter()
    for times, lengths in packing.plan_sequences(counts, 256):
        assert sum(lengths) <= 256
        for n in lengths:
            used[n] += times
    assert used == counts


def test_byte_bpe_matches_the_ranks_library_and_decodes_exactly(documents, nothing, texts):
    import tiktoken

    pieces = byte_bpe.read_ranks(byte_bpe.rank_path())
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    rows = byte_bpe.encode_and_decode(documents, byte_bpe.rank_path()).collect()
    want = Counter((t[0], np.array(coder.encode_ordinary(t[1] or ""), "<u4").tobytes(), (t[1] or "").encode()) for t in texts)
    assert Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in rows) == want
    assert byte_bpe.encode_and_decode(nothing, byte_bpe.rank_path()).isEmpty()


def test_repeats_match_brute_force(documents, nothing, texts):
    length = repeats.LENGTH
    data = [(t[1] or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        want[hashlib.md5(d).digest()] = np.frombuffer(d, np.uint8)[~gone].tobytes()
    rows = repeats.without_repeats(documents).collect()
    assert {bytes(r["key"]): bytes(r["kept"]) for r in rows} == want
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["spans"]) for r in rows)
    assert any(r["spans"] for r in rows)
    assert repeats.without_repeats(nothing).isEmpty()


def test_pipeline_cuts_repeats_of_more_than_fifty_words(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    long, short = " ".join(words(90, 51)), " ".join(words(91, 50))
    assert len(long) < repeats.LENGTH
    own = [" ".join(words(92 + k, 40)) for k in range(8)]
    rows = [(k, f"{own[2 * k]} {(long, long, short, short)[k]} {own[2 * k + 1]}", "en", None, k) for k in range(4)]
    cut = pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), "")
    want = {k: f"{own[2 * k]}  {own[2 * k + 1]}" if k < 2 else rows[k][1] for k in range(4)}
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == want


def test_maximal_repeats_match_brute_force(monkeypatch):
    monkeypatch.setattr(repeats, "LENGTH", 3)
    for seed in range(200):
        pick = random.Random(seed)
        runs = [bytes(pick.choices(b"ab", k=pick.randint(3, 14))) for _ in range(pick.randint(1, 5))]
        starts = [(r, i) for r, run in enumerate(runs) for i in range(len(run) - 2)]
        found: dict[bytes, set] = {}
        for r, i in starts:
            for end in range(i + 3, len(runs[r]) + 1):
                found.setdefault(runs[r][i:end], set()).add((r, i))
        want = set()
        for passage, places in found.items():
            left = {runs[r][i - 1] if i else None for r, i in places}
            right = {(runs[r] + b"$")[i + len(passage)] for r, i in places}
            ends = sum(i + len(passage) == len(runs[r]) for r, i in places)
            if len(places) > 1 and (len(left) > 1 or None in left) and (len(right) > 1 or ends):
                want.add((len(passage), frozenset(places)))
        before = [runs[r][i - 1] if i else -1 for r, i in starts]
        order, groups = repeats.maximal_repeats([runs[r][i:] for r, i in starts], before)
        assert {(n, frozenset(starts[at] for at in order[a:b])) for n, a, b in groups} == want
        marks = repeats.repeated_starts(runs)
        assert [bool(marks[r][i]) for r, i in starts] == [len(found[runs[r][i : i + 3]]) > 1 for r, i in starts]


def test_near_texts_match_brute_force(documents, nothing, texts):
    sets = {}
    for t in texts:
        w = (t[1] or "").split()
        sets[t[1] or ""] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = {a: sum(a != b and bool(x & y) and 5 * len(x & y) >= 4 * len(x | y) for b, y in sets.items()) for a, x in sets.items()}
    rows = near_texts.near_texts(documents).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in rows) == Counter((t[0], links[t[1] or ""]) for t in texts)
    assert max(links.values()) == 9
    assert sum(r["kept"] for r in rows) == len(sets) - 9
    assert near_texts.near_texts(nothing).isEmpty()


def test_unrelated_long_texts_are_dropped_before_their_sets_are_compared(spark):
    rows = [(k, " ".join(words(200 + k, 600)), "en", None, k) for k in range(40)]
    rows.append((40, rows[0][1] + " more", "en", None, 40))
    sketches = near_texts.sketched(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").orderBy("id").collect()
    size = near_texts.BANDS * near_texts.BAND_VALUES
    left, right = near_texts._likely(pa.array([bytes(r["data"][:size]) for r in sketches]), None)
    assert list(zip(left.tolist(), right.tolist())) == [(0, 40)]


def test_likelihoods_are_probabilities_and_beat_single_words(spark, documents, nothing, texts):
    model = ngram_model.train(documents)
    own = ngram_model.Model(**model)
    known = sorted({w.lower() for t in texts for w in (t[1] or "").split()})
    data = " ".join(["again", *known[:3]]).encode()
    tokens, first = ngram_model.tokens_of(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    assert (own.log10(tokens, first)[0] <= 0).all()
    rows = documents.select("doc_id", ngram_model.scorer(model)("text").alias("s")).select("doc_id", "s.*").collect()
    assert len(rows) == len(texts)
    assert all(r["n_known"] == r["n_tokens"] for r in rows)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    empty = ngram_model.scorer(ngram_model.train(nothing))
    assert documents.select(empty("text").score.alias("s")).where("isnan(s) or s is null").isEmpty()


def test_quality_keeps_clean_text_and_drops_noise(spark):
    vocabulary = words(5, 60)
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choices(vocabulary, k=60)), "en", None, 1) for i in range(600)]
    rows += [(1000 + i, " ".join(f"{w}###" for w in pick.choices(vocabulary, k=60)), "en", None, 0) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    judged = quality.with_quality(df, df.where("n = 1 and doc_id % 2 = 0").select("doc_id")).collect()
    assert sum(r["quality"]["kept"] for r in judged if r["n"] == 1) >= 590
    assert not any(r["quality"]["kept"] for r in judged if r["n"] == 0)
    untrusted = quality.with_quality(df, df.select("doc_id").limit(0))
    assert untrusted.where("not quality.kept").isEmpty()


def test_quality_learns_from_all_trusted_text_but_a_fifth(spark, monkeypatch):
    learned, train = [], ngram_model.train
    monkeypatch.setattr(ngram_model, "train", lambda texts: learned.append(texts.count()) or train(texts))
    df = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("en").alias("lang"))
    assert quality.with_quality(df, df.select("doc_id")).where("quality.kept").count() == 30_000
    assert 23_500 < learned[0] < 24_500


def test_quality_thresholds_use_all_trusted_text_of_a_language(spark):
    pick, common, rare = random.Random(13), words(14, 60), [f"{w}q" for w in words(15, 60)]
    rows = [(i, " ".join(pick.choices(rare if i % 20 == 0 else common, k=60)), "fr" if i % 20 == 0 else "en", None, 1) for i in range(6000)]
    df = spark.createDataFrame(rows, SCHEMA)
    judged = quality.with_quality(df, df.select("doc_id")).select("lang", "quality.*").collect()
    assert len({r["threshold"] for r in judged}) == 2
    assert sum(r["kept"] for r in judged if r["lang"] == "fr") >= 290


def test_toxicity_is_learned_for_unseen_texts(spark):
    vocabulary, pick = words(7, 300), random.Random(8)
    rows = []
    for i in range(3000):
        text = pick.choices(vocabulary, k=40)
        if i % 5 == 0:
            text[pick.randrange(40)] = pick.choice(["Vilething,", "nastyword", "badname."])
        rows.append((i, " ".join(text), "en", None, int(i % 5 == 0)))
    df = spark.createDataFrame([*rows, (-1, None, None, None, None)], SCHEMA)
    score = toxicity.scorer(toxicity.fit(df.where("doc_id % 7 != 0"), label_col="n"))
    scored = df.select("doc_id", "n", score("text").alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    held_out = [r for r in scored if r["doc_id"] % 7 == 0 and r["n"] is not None]
    assert np.mean([(r["score"] >= 0.5) == (r["n"] == 1) for r in held_out]) > 0.97


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(9).standard_normal((400, 16))
    x[200:260] = x[0] + 0.05 * x[200:260]
    x[300:310] = x[1]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, x[1].tolist(), None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), x


def test_near_vectors_match_brute_force(vectors):
    df, x = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= near_vectors.LEAST_COSINE) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    rows = {r["vec_id"]: r for r in near_vectors.near_vectors(df).collect()}
    assert [rows[i]["n_links"] for i in range(len(x))] == linked.sum(1).tolist()
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in rows if i >= 1000)
    assert all(rows[i]["component_id"] == 0 for i in range(200, 260, 2))
    assert near_vectors.near_vectors(df.limit(0)).isEmpty()


def test_nearest_vectors_match_brute_force(vectors):
    df, x = vectors
    rows = nearest_vectors.nearest(df.where("vec_id < 2000"), F.col("vec_id") % 20 == 0, k=5).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, len(x), 20):
        scores = np.round(x @ x[q], 9)
        scores[q] = -np.inf
        assert found[q] == np.lexsort((np.arange(len(x)), -scores))[:5].tolist()
    assert nearest_vectors.nearest(df.limit(0), F.col("vec_id") == 0).isEmpty()


@pytest.mark.parametrize("limits", [("STRETCH",), ("STRETCH", "LARGEST_STRETCH")])
def test_nearest_vectors_are_found_among_many_stretches(spark, monkeypatch, limits):
    for name in limits:
        monkeypatch.setattr(nearest_vectors, name, 100)
    x = np.random.default_rng(12).standard_normal((8000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest_vectors.nearest(df, F.col("vec_id") % 40 == 0).collect()
    scores = x[::40] @ x.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    nearest = np.argsort(-scores, 1)[:, :20]
    assert len(rows) == nearest.size
    assert np.mean([r["vec_id"] in nearest[r["query_id"] // 40] for r in rows]) >= 0.9


def test_candidates_of_a_query_do_not_multiply_with_the_table():
    seen = {n: orderings * min(cuts, 2 * reach + 1) for n in (1, 10_000, 50_000, 10**6, 3 * 10**6)
            for orderings, cuts, reach in [nearest_vectors.layout(n)]}
    assert seen[1] == seen[10_000] == seen[50_000]
    assert seen[10**6] == seen[3 * 10**6] <= 48


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = nearest_vectors.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_pipeline_stages_keep_columns(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in pipeline.STAGES:
        columns, rows = docs.columns, docs.count()
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= rows
    assert docs.where("offset + length > 2048").isEmpty()
    assert zlib.crc32(docs.orderBy("doc_id", "piece").first()["ids"]) >= 0


def test_scores_do_not_depend_on_how_many_files_a_worker_may_map(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 500)
    model = ngram_model.train(documents)
    assert model["shards"] > 100
    found = []
    for most in (400, 3):
        monkeypatch.setattr(ngram_model, "MAPPED_FILES", most)
        own = ngram_model.Model(**model)
        data = np.frombuffer(" ".join(words(1, 400)).encode(), np.uint8)
        found.append(own.log10(*ngram_model.tokens_of(data, np.array([0, len(data)])))[0])
        assert len(own._mapped) <= most
    assert np.array_equal(*found) and found[0].max() > -4
