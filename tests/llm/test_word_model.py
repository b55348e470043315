"""Counts and single-word scores against brute force; the model's probabilities and held-out perplexity."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sentiflow.llm import word_model


@pytest.mark.parametrize("words, pairs", [(word_model.VOCABULARY, word_model.HELD_PAIRS), (50, 20)])
def test_documents_against_brute_force(spark, sf001, monkeypatch, words, pairs):
    monkeypatch.setattr(word_model, "VOCABULARY", words)
    monkeypatch.setattr(word_model, "HELD_PAIRS", pairs)
    docs = {r.doc_id: (r.text or "").encode().lower().split() + [b" "] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in docs.items() if i not in held_out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    found = word_model.scored_documents(spark, sf001).collect()
    assert len(found) == len(docs)
    for r in found:
        words = docs[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words) and abs(r.base_score - base) < 1e-6 * len(words)
    new = [r for r in found if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


@pytest.mark.parametrize("piece", [1, 40, 1 << 20])
def test_words_are_told_apart_as_by_splitting(monkeypatch, piece):
    monkeypatch.setattr(word_model, "PIECE", piece)
    # Made-up texts: random bytes, of which many are white space or differ in case only.
    rng = np.random.default_rng(1)
    texts = [None, b"", b" ", b"a", b"B a", b"ab ", b"ba", *(rng.choice(list(b"abAB\x00\x1c\xc3 \t\n\v\f\r"), n).astype(np.uint8).tobytes() for n in range(60)), b"", None]
    found = []
    for hashes, starts in word_model.tokens(pa.array([b"x y", *texts], pa.binary()).slice(1)):
        found += np.split(hashes, starts[1:])
    expected = [(t or b"").lower().split() + [b" "] for t in texts]
    assert list(map(len, found)) == list(map(len, expected))
    pairs = {(w, h) for words, hashes in zip(expected, found) for w, h in zip(words, hashes.tolist())}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([("a b a c a b",), ("b c",), ("a b b b c",), (None,)], "text string")
    model = word_model.fit(texts)
    pairs = np.arange(model.vocabulary.kinds**2)
    gains = {r.pair: r.gain for r in model.gains.collect()}
    chances = model.restaurants.shared(pairs) * 10.0 ** np.array([gains.get(p, 0.0) for p in pairs])
    assert np.allclose(chances.reshape(model.vocabulary.kinds, -1).sum(axis=1), 1)


def test_held_and_joined_pairs_score_alike(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "a b a c a b"), (2, "b c"), (3, "a b b b c"), (4, "c new a"), (5, None)], "id int, text string")
    found = []
    for held in (word_model.HELD_PAIRS, 0):
        monkeypatch.setattr(word_model, "HELD_PAIRS", held)
        found.append({r.id: r.score for r in word_model.score(texts, word_model.fit(texts.filter("id < 4"))).collect()})
    assert found[0] == pytest.approx(found[1])


@pytest.mark.parametrize("customers", [2, 3, 10, 100, 400])
@pytest.mark.parametrize("new", [1e-9, 0.1, 1.5, 40, 1e5])
def test_tables_follow_their_conditional_distribution(customers, new):
    # Weights of all seatings with so many tables: one more customer opens a table or joins one of those there.
    tables = np.arange(customers + 1)
    weights = (tables == 1).astype(float)
    for seated in range(1, customers):
        joined = weights * np.maximum(seated - word_model.DISCOUNT * tables, 0)
        weights = joined + new * np.append(0, weights[:-1])
        weights /= weights.sum()
    mean = weights @ tables
    spread = weights @ (tables - mean) ** 2
    drawn = word_model.seat(np.random.default_rng(2), np.full(20_000, customers), np.full(20_000, float(new)))
    assert abs(drawn.mean() - mean) < 5 * (spread / 20_000) ** 0.5 + 1e-3
    assert abs(drawn.var() - spread) < 0.1 * spread + 2e-3


def test_tables_of_very_frequent_words():
    drawn = word_model.seat(np.random.default_rng(2), np.full(5000, 10**9), np.full(5000, 1.5))
    assert abs(drawn.mean() - 4) < 0.15


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "A b b", 0), (1, "A b b", 0), (None, None, 0), (2, " ", 0), (3, "new", 0)], "doc_id long, text string, score int")
    rows = word_model.score(docs, word_model.fit(docs.filter("doc_id = 1"))).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 1), (1, 1), (2, 1), (4, 4), (4, 4)]
    assert all(r.score < 0 for r in rows)
    assert word_model.score(docs.limit(0), word_model.fit(docs.limit(0))).count() == 0
