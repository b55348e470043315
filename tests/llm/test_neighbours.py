"""Nearest neighbours against brute force: exact on small made-up rows, recall on the sample tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import neighbours


def brute_force(vectors, queries, k=5):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    out = {}
    for q in queries:
        near = np.round(matrix @ matrix[np.searchsorted(ids, q)], 12)
        order = [i for i in np.lexsort((ids, -near)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), near[i]) for i in order]
    return out


def test_odd_vectors_and_many_copies(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=16).astype(np.float32).tolist() for i in range(1, 150)}
    vectors |= {i: vectors[7] for i in range(150, 210)}
    rows = [(i, v, 0) for i, v in vectors.items()]
    rows += [(300, None, 0), (350, [0.0] * 16, 0), (400, [None] + [1.0] * 15, 0), (450, [float("nan")] * 16, 0), (500, [1.0] * 3, 0), (None, [1.0] * 16, 0), (550, [float("inf")] * 16, 0)]
    rows += [rows[i] for i in (6, 49, 49, 120)]  # repeated rows count once
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, block_rows=300).orderBy("query_id", "rank").collect()
    expected = brute_force(vectors, [50, 100, 150, 200])
    got = {q: [(r.vec_id, round(r.score, 12)) for r in found if r.query_id == q] for q in {r.query_id for r in found}}
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in expected.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in got for a, b in zip(got[q], expected[q]))
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_recall_on_embeddings(spark, sf01):
    path = sf01.replace("sf0.01", "sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()}
    rows = neighbours.nearest(spark.read.parquet(f"{path}/embeddings.parquet"), F.col("vec_id") % 50 == 0, block_rows=400).collect()
    expected = brute_force(vectors, {r.query_id for r in rows})
    right = sum(r.vec_id in {i for i, _ in expected[r.query_id]} for r in rows)
    assert right / (5 * len(expected)) > 0.9


def test_queries_meet_several_blocks(spark, sf01):
    frame = spark.read.parquet(f"{sf01.replace('sf0.01', 'sf0.1')}/embeddings.parquet")
    expected = brute_force({r.vec_id: r.embedding for r in frame.collect()}, [r.vec_id for r in frame.filter("vec_id % 50 = 0").collect()])
    rows = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, block_rows=50).collect()
    assert sum(r.vec_id in {i for i, _ in expected[r.query_id]} for r in rows) / (5 * len(expected)) > 0.9


@pytest.mark.parametrize("size", [50_000, 300_000])
def test_recall_holds_as_tables_grow(size):
    # Made-up vectors without any structure, the hardest case for curves.
    vectors = np.random.default_rng(1).normal(size=(size, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = np.arange(0, size, size // 200)
    near = vectors[queries] @ vectors.T
    near[np.arange(len(queries)), queries] = -1
    best = np.argpartition(-near, 5, axis=1)[:, :5]
    met = np.zeros(best.shape, bool)
    for curve in range(neighbours.CURVES):
        block = np.empty(size, np.int64)
        block[np.argsort(neighbours.curve_keys(vectors, curve), kind="stable")] = np.arange(size) // neighbours.BLOCK_ROWS
        met |= np.abs(block[best] - block[queries][:, None]) <= neighbours.reach(size, neighbours.BLOCK_ROWS)
    assert met.mean() > 0.9


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = neighbours.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
