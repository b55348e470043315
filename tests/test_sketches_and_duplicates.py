"""Approximate summaries within their error bounds, near duplicates on built rows."""

from __future__ import annotations

import collections
from sentiflow.operators import features, sketches
from sentiflow.plans.inputs import corpus


def test_frequent_terms_match_exact_document_frequencies(spark, sf01):
    df = corpus(spark, sf01)
    got = {r.token: r.approx_doc_freq for r in sketches.frequent_terms(df).collect()}
    docs = features.filtered_words(df.select("reviewText")).collect()
    n = len(docs)
    freq = collections.Counter()
    for r in docs:
        freq.update({w for w in r.filtered if w != ""})
    must = {w for w, c in freq.items() if c >= 0.005 * n}
    assert must <= got.keys()
    assert all(freq[w] >= 0.004 * n for w in got)
    assert all(abs(got[w] - freq[w]) <= 0.001 * n for w in got)


def test_frequent_terms_of_long_texts_are_complete(spark):
    # Made-up texts of 150 distinct words out of 20,000, each with three of 300 words that must be reported.
    df = spark.range(2000).selectExpr(
        "concat_ws(' ', transform(sequence(1, 147), i -> concat('w', pmod(hash(id, i), 20000))), "
        "concat('c', id % 100), concat('d', id % 100), concat('e', id % 100)) as reviewText"
    )
    got = {r.token: r.approx_doc_freq for r in sketches.frequent_terms(df).collect()}
    assert {f"{c}{i}" for c in "cde" for i in range(100)} <= got.keys()
    assert got["c7"] == 20


def _records(spark, rows):
    from sentiflow.schemas import REVIEW_SCHEMA

    full = [(rid, asin, None, helpful, text, rating, None, secs, None) for rid, asin, helpful, text, rating, secs in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)
