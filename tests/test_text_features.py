"""Tokens, stop words, hashed buckets and IDF against known values."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from sentiflow.operators import features


def _words(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, reviewText string")
    out = fn(df).orderBy("i").collect()
    return [list(r[-1]) for r in out]


def test_stop_words_are_sparks_english_list(spark):
    assert features.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(features.ENGLISH_STOP_WORDS) == 181
    assert {"no", "nor", "not"} <= set(features.ENGLISH_STOP_WORDS)


def test_tokenizer_edge_cases(spark):
    texts = ["", "   ", " Big  Box ", "A\tb\nc", "Nice, NOT loud!", "x y", "ÉTÉ ok", "a\x0bb\x0cc\rd  "]
    got = _words(spark, texts, lambda df: features.tokenize(df).select("i", "words"))
    assert got == [
        [""],
        [],
        ["", "big", "", "box"],
        ["a", "b", "c"],
        ["nice,", "not", "loud!"],
        ["x y"],
        ["été", "ok"],
        ["a", "b", "c", "d"],
    ]


def test_null_text_is_left_out(spark):
    df = spark.createDataFrame([(1, None), (2, "ok")], "i int, reviewText string")
    assert features.tokenize(df).count() == 1


def test_stop_word_removal_keeps_order_repeats_and_punctuation(spark):
    texts = ["Nice, NOT loud!", "A\tb\nc", "the box THE box not, not!", ""]
    got = _words(spark, texts, lambda df: features.filtered_words(df).select("i", "filtered"))
    assert got == [["nice,", "loud!"], ["b", "c"], ["box", "box", "not,", "not!"], [""]]


def test_bucket_of_known_words(spark):
    # Buckets of single words under MurmurHash3 (x86, 32-bit, seed 42) modulo 10,000.
    known = {"": 3372, "a": 6467, "ok": 2645, "box": 7922, "loud": 350, "sturdy": 1590, "excellent": 8185,
             "été": 3461}
    rows = [(w,) for w in known]
    df = spark.createDataFrame(rows, "w string").select(F.array("w").alias("filtered"), "w")
    tf = features.hashing_tf("filtered", "v").transform(df)
    got = {r["w"]: r["bucket"] for r in features.explode_vector(tf, "v", ["w"]).collect()}
    assert got == known


def test_long_form_tf_adds_colliding_and_repeated_words(spark):
    df = spark.createDataFrame([("box box ok",), ("box box ok",), ("ok",), (None,)], "reviewText string")
    rows = {(r.reviewText, r.bucket): r.tf for r in features.hashed_term_frequency(df).collect()}
    assert rows == {("box box ok", 7922): 2.0, ("box box ok", 2645): 1.0, ("ok", 2645): 1.0}


def test_idf_formula_and_tfidf_weights(spark):
    docs = spark.createDataFrame([("box box ok",), ("ok",), ("ok loud",)], "reviewText string")
    model = features.fit_idf_model(docs)
    idf = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_table(spark, model).collect()}
    assert len(idf) == 10_000
    assert idf[7922] == (1, pytest.approx(math.log(2)))
    assert idf[2645] == (3, pytest.approx(0.0))
    assert idf[1] == (0, pytest.approx(math.log(4)))
    weights = features.tfidf_long(features.hashed_term_frequency(docs), features.idf_table(spark, model))
    w = {(r.reviewText, r.bucket): r.weight for r in weights.collect()}
    assert w[("box box ok", 7922)] == pytest.approx(2 * math.log(2))
    assert w[("ok", 2645)] == 0.0


def test_top_terms_rank_by_document_frequency_then_bytes(spark):
    rows = [("zeta alpha", 2.0), ("alpha beta", 4.0), ("beta Zeta", 5.0), ("alpha alpha", 1.0), ("", 1.0)]
    df = spark.createDataFrame(rows, "reviewText string, overall double").withColumn(
        "label", F.when(F.col("overall") < 3, 0).otherwise(2)
    )
    got = [(r.label, r.rank, r.token, r.doc_freq) for r in
           features.top_terms_per_class(df, k=2).orderBy("label", "rank").collect()]
    assert got == [(0, 1, "alpha", 2), (0, 2, "zeta", 1), (2, 1, "beta", 2), (2, 2, "alpha", 1)]


def test_partitions_of_long_form_counts_hold_little_text(spark, monkeypatch):
    monkeypatch.setattr(features, "REPEATED_TEXT_BYTES", 2000)
    # Made-up reviews, some of them repeated.
    texts = [(f"sturdy box number {i % 150} " + "word" * (i % 7),) for i in range(200)] + [(None,)]
    counts = features.hashed_term_frequency(spark.createDataFrame(texts, "reviewText string"))
    held = counts.select(F.spark_partition_id().alias("part"), "reviewText").distinct().groupBy("part")
    sizes = [r.size for r in held.agg(F.sum(F.octet_length("reviewText")).alias("size")).collect()]
    assert len(sizes) > 2 and max(sizes) < 4000
    assert counts.select("reviewText").distinct().count() == len({t for t, in texts if t})


def test_partitions_of_weighted_counts_hold_little_text(spark, monkeypatch):
    monkeypatch.setattr(features, "REPEATED_TEXT_BYTES", 2000)
    # Made-up reviews.
    texts = spark.createDataFrame([(f"sturdy box number {i} of many boxes",) for i in range(200)], "reviewText string")
    idf = features.idf_table(spark, features.fit_idf_model(texts))
    weighted = features.tfidf_long(features.hashed_term_frequency(texts), idf)
    held = weighted.select(F.spark_partition_id().alias("part"), "reviewText").distinct().groupBy("part")
    sizes = [r.size for r in held.agg(F.sum(F.octet_length("reviewText")).alias("size")).collect()]
    assert len(sizes) > 2 and max(sizes) < 4000
