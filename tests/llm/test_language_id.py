"""Language identification on held-out documents and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sentiflow.llm import language_id


def test_held_out_documents(spark, sf01):
    found = language_id.predict_languages(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    right = [r.lang_pred == r.lang for r in rows]
    assert len(rows) > 200 and np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up one-line texts in two languages; the odd rows teach nothing or have no letters.
    rows = [(1, "the cat and the hat", "en", 1), (2, "der hund und die katze", "de", 1), (3, None, "en", 1),
            (4, "the hat nobody knows", None, 1), (5, "", "de", 1), (6, "123 --- !", None, 1), (2, "und der hund", "de", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    model = language_id.fit(docs)
    assert model.languages == ["de", "en"]
    found = [(r.doc_id, r.language.lang) for r in language_id.identify(docs, model).collect()]
    assert found == [(1, "en"), (2, "de"), (3, "und"), (4, "en"), (5, "und"), (6, "und"), (2, "de")]
    nothing = language_id.fit(docs.limit(0))
    assert {r.language.lang for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_more_languages_than_one_byte_of_flags():
    rng = np.random.default_rng(3)
    grams = {f"l{i:02}": rng.integers(1, 1 << 60, 500) for i in range(20)}
    model = language_id.LanguageFilter.of(grams)
    for i, own in enumerate(grams.values()):
        shares = model.shares(own)
        assert shares.argmax() == i and shares[i] == 1 and np.delete(shares, i).max() < 0.05
