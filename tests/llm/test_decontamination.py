"""Benchmark passages in documents against a brute-force search by words."""

from __future__ import annotations

import random
import re

from sentiflow.llm import decontamination as d


def brute_force(text, items):
    words = lambda t: re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        other = words(item)
        for i in range(max(min(1, len(other)), len(other) - 12)):
            window = other[i : i + 13]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item_id)
    return len(own), len(hit), sorted(str(f) for f in found if f is not None)


def test_small_texts_against_brute_force(spark):
    rng = random.Random(11)
    words = ["ab", "AB", "c", "é", "Éa", "10", "z_", "a-b"]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "."]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 13, 14, 20]))) for i in range(25)] + [(1, None), (3, "..."), (None, "c c c c"), (4, "")]
    texts = [some(5) + rng.choice(items[:25])[1] + some(9) if i % 2 else some(rng.randint(0, 60)) for i in range(0, 20)]
    texts += [None, "", "  ", "c c c c", items[2][1] * 3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, contamination int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (d.AUTOMATON_BYTES, 200):
        found = {r.doc_id: r.contamination for r in d.find_passages(docs, benchmark, automaton_bytes=limit).collect()}
        for i, text in enumerate(texts):
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == brute_force(text, items), text
            pieces = " ".join(text[p.start : p.end] for p in found[i].passages)
            assert brute_force(pieces, [])[0] == found[i].n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert d.find_passages(docs, empty).filter(d.contaminated()).count() == 0
    assert d.find_passages(docs.limit(0), empty).count() == 0


def test_planted_items_are_found(spark, sf001):
    flagged = d.contaminated_documents(spark, sf001)
    assert 0 < flagged.filter("contaminated").count() < flagged.count() / 2
