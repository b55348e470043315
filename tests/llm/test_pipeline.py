"""The stages from documents to tokens on small made-up rows and on the sample tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    item, passage, copied = some(30), some(60), some(200)
    rows = [
        (1, some(100), "en"), (2, "12 34 !!", None), (3, copied, "en"), (4, copied.upper(), None),
        (5, some(80) + " " + passage, "en"), (6, passage + " " + some(90), None), (7, some(20) + " " + item, "en"),
        (8, None, None), (None, some(50), None), (9, passage, "en"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == {1, 3, 4, 5, 6, 7, 9, None}
    assert set(kept["near_duplicates"]) == {1, 3, 5, 6, 7, 9, None}
    assert set(kept["repeats"]) == {1, 3, 5, 6, 7, None}
    assert len(kept["repeats"][6]) <= len(rows[5][1]) - len(passage)
    assert set(kept["decontamination"]) == {1, 3, 5, 6, None}
    tokens = corpus_pipeline.encoded(spark, docs, folder).collect()
    assert len(tokens) == 5 and all(t.exact and t.n_tokens == len(t.token_ids) > 0 for t in tokens)


def test_repeated_rows_extra_columns_and_an_empty_table(spark, tmp_path):
    rng = random.Random(2)
    some = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))
    one, two, three = some(), some(), some()
    # The third id has a copy of the first text and one of its own; the last text is in no known letters.
    rows = [(1, one, "en"), (1, one, "en"), (2, one, "en"), (3, one, "en"), (3, two, "en"), (4, three, None), (4, three, None), (5, "\u4f60\u597d " * 40, None)]
    folder, schema = str(tmp_path), "doc_id long, text string, lang string, source string, n_chars long, spans int, leads int, language int"
    docs = spark.createDataFrame([(*r, "s", len(r[1]), 1, 2, 3) for r in rows], schema)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, corpus_pipeline.known_language(spark, docs, folder), folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, one), (3, one), (3, two), (4, three)])
    for table in (kept, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.stored(stage(spark, table, folder), name)
            assert name == "tokens" or table.columns == docs.columns
    assert table.count() == 0


def test_sample_documents(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    assert 0 < result.count() < 200 and result.filter("not exact").count() == 0
