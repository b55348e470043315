"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from sentiflow.llm import ranked_search as rs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, queries, k=10):
    held = [(i, Counter(words(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in dict.fromkeys(queries):
        scored = []
        for doc_id, counts in held:
            m = 25 + 75 * counts.total() * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * counts[w] // (1000 * counts[w] + 8 * m))
                for w in words(text) if counts[w]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            out.append((item, rank, doc_id, -score))
    return sorted(out, key=repr)


def check(spark, docs, queries, parts=3):
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(parts)
    items = spark.createDataFrame(queries, "item_id string, text string")
    assert sorted(map(tuple, rs.search(rs.build_index(table), items).collect()), key=repr) == brute_force(docs, queries)


def test_odd_texts_ties_and_repeated_rows(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", *(f"w{i}" for i in range(60)), "Ärger", "ärger", "x-y", "İ", "K"]
    some = lambda n: " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, some(rng.randint(1, 60))) for i in range(700)]
    docs += [(1000 + i, "the same text w9 w50") for i in range(50)]  # more equal scores than are returned
    docs += [(5, docs[5][1]), (5, "w9 w9"), (None, "w9 w50"), (2000, None), (2001, ""), (2002, "!?"), (2003, some(40_000) + " w59")]
    queries = [(str(i), some(rng.randint(1, 25))) for i in range(25)]
    queries += [("a", "w9 w9 w50"), ("a", "w9 w9 w50"), ("a", "w7"), (None, "w50 W9"), ("b", None), ("c", ""), ("d", "unknown"), ("e", some(5000)), ("f", "ÄRGER Ärger")]
    check(spark, docs, queries)


def test_queries_joined_in_chunks_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rs, "QUERIES_TOGETHER", 3)
    monkeypatch.setattr(rs, "SENT_PAIRS", 0)
    docs = [(i, f"a{i % 7} b{i % 5} c{i % 3} d") for i in range(60)]
    check(spark, docs, [(str(i), f"a{i} b{i} c{i} c{i} d") for i in range(10)])


def test_empty_tables(spark):
    check(spark, [], [("a", "x")])
    check(spark, [(1, "x")], [])
    check(spark, [(1, "x")], [("a", "x")])


def test_reading_stops_early_and_keeps_ties():
    rng = np.random.default_rng(2)
    size = 20_000
    lists = []
    for weight in (50, 9, 2):
        docs = np.sort(rng.choice(size, size // 2, replace=False))
        lists.append((rs.ImpactList(docs, weight * rng.integers(1, 1000, len(docs))), 1 + weight % 2))
    whole = np.zeros(size, np.int64)
    for one, repeats in lists:
        whole[one.docs] += repeats * one.by_doc
    found, scores = rs.best_positions(lists, size, 10)
    kth = np.sort(whole)[-10]
    assert (whole[found] == scores).all() and set(np.flatnonzero(whole >= kth)) <= set(found)
    assert len(found) < size // 4


def test_all_benchmark_items(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, rs.documents_for_benchmark(spark, sf001).collect()), key=repr) == brute_force(docs, items)
