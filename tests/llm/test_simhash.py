"""SimHash groups against a brute-force version on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sentiflow.llm import simhash
from sentiflow.llm.components import components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id reachable over fingerprints at most three bits apart."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints:
            for j, q in prints:
                if (p ^ q).bit_count() <= 3 and group[i] > group[j]:
                    group[i] = group[j]
                    changed = True
    return group


def test_documents_against_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices("aa bb cc dd ee ff gg hh".split(), k=400)) for _ in range(6)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "é x y", "0"]
    for text in base:
        words = text.split()
        for i in range(8):
            words[rng.randrange(400)] = f"w{i}"
            texts.append("  ".join(words))
    rows = [(i * 7 % 97, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, slow_fingerprint(t)) for i, t, _ in rows]
    groups = slow_groups(prints)
    assert len(set(groups.values())) < len(groups) - 10
    for i, p in prints:
        assert (found[i].fingerprint, found[i].component_id) == (f"{p:016x}", groups[i])


def test_links_over_many_small_tiles(spark):
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    prints = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(12):
            flips = rng.choice(63, rng.integers(1, 5), replace=False)
            prints.add(c ^ sum(1 << int(b) for b in flips))
    rows = [(p, i) for i, p in enumerate(sorted(prints))]
    frame = spark.createDataFrame(rows, "fingerprint long, node long")
    links = simhash.near_links(frame, tile_size=2)
    found = {r.node: r.component for r in components(links).collect()}
    groups = slow_groups([(i, p) for p, i in rows])
    assert {i: found.get(i, i) for i in groups} == groups


def test_spark_hash_agrees(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two é")).alias("h")).first()
    assert row.h % (1 << 64) == xxhash.xxh64_intdigest("one two é".encode(), 42)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (None, "lonely text here"), (5, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("(id * 37) % 200 as a", "((id - 1) * 37) % 200 as b")
    assert {r.component for r in components(links).collect()} == {0}
