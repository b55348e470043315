"""Looking at models: effects, held-out folds, later years, and which model is served."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import model, model_review, preparations, prepare, split
from sentiflow.plans.inputs import corpus
from sentiflow.sources.store import latest_version, stored

CLASSES = model_review.PROBABILITIES


@pytest.fixture(scope="module")
def training(spark, sf01):
    rows = prepare.prepare_training(split.assign_folds(corpus(spark, sf01)), keep=["fold", "unixReviewTime"])
    return stored(rows, "training-for-tests")


def test_an_effect_is_the_change_when_the_word_is_added(spark, training):
    fitted = model.fit(training)
    effects = {(r.label, r.token): r for r in model_review.word_effects(fitted, training, least_rows=20, k=5).collect()}
    assert len(effects) == 15
    tokens = sorted({token for _, token in effects})
    texts = spark.createDataFrame([(t, n) for t in ["", *tokens] for n in ("plain words", "something else")], "token string, rest string")
    scored = model.score(fitted, texts.withColumn("reviewText", F.concat_ws(" ", "rest", "token"))).collect()
    logs = {(r.token, r.rest): [math.log(r[c]) for c in CLASSES] for r in scored}
    for (label, token), row in effects.items():
        for rest in ("plain words", "something else"):
            score = lambda word: logs[word, rest][label] - sum(logs[word, rest]) / 3
            assert score(token) - score("") == pytest.approx(row.effect, abs=1e-9)
        held = training.where(F.array_contains(F.split(F.lower("reviewText"), r"\s"), token)).count()
        assert row.doc_freq == held


def test_each_row_is_scored_by_a_model_that_never_saw_it(spark, training):
    # Other labels in one fold change the models of the other folds, but nothing in its own.
    wrong = training.withColumn("label", F.when(F.col("fold") == 1, 2 - F.col("label")).otherwise(F.col("label")))
    before, after = ({(r.fold, r.reviewText): r.prob_negative for r in model_review.scores_by_fold(rows, 3).collect()} for rows in (training, wrong))
    assert before.keys() == after.keys()
    changed = {key for key in before if abs(before[key] - after[key]) > 1e-9}
    assert {fold for fold, _ in changed} == {0, 2}


def test_suggestions_follow_from_the_probabilities(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        draws = [rng.choice([0.1, 0.2, 0.4, 0.7]) for _ in CLASSES]
        rows.append((i, rng.choice([0, 2]) if i < 290 else 1, *(d / sum(draws) for d in draws)))
    for some in (rows, rows[:290]):  # in the second table a class has no bar
        bars = [[r[2 + c] for r in some if r[1] == c] for c in range(3)]
        bars = [sum(b) / len(b) if b else None for b in bars]
        found = model_review.suggest_labels(spark.createDataFrame(some, "i int, label int, prob_negative double, prob_neutral double, prob_positive double"))
        for r in found.collect():
            others = [(-r[2 + c], c) for c in range(3) if c != r.label and bars[c] is not None and r[2 + c] >= bars[c]]
            assert r.suggested_label == (min(others)[1] if others and r[2 + r.label] < bars[r.label] else None)


def test_later_years_change_nothing_earlier(spark, training):
    rows = model_review.yearly_rows(training)
    whole = model_review.walk_forward(rows)
    assert [r[0] for r in whole] == [2011, 2012, 2013, 2014]
    assert model_review.walk_forward(rows.where("year < 2013")) == whole[:2]
    # The summed document frequencies give the model that fitting the whole pipeline gives.
    year = F.year(F.timestamp_seconds("unixReviewTime"))
    fitted = model.fit(training.where(year < 2012))
    tested = model.score(fitted, training.where(year == 2012), probabilities=False)
    assert whole[1][4] == pytest.approx(tested.where("prediction = label").count() / tested.count(), abs=0.005)
    assert model_review.walk_forward(rows.limit(0)) == []


def test_preparations_give_these_words(spark):
    # Made-up reviews.
    rows = [("This is NOT good", "Don't buy it", 0), ("I can't say no", None, 1), ("", "", 2), ("good", "great", 2)]
    reviews = spark.createDataFrame(rows, "reviewText string, summary string, label int")
    words = {}
    for name in preparations.PREPARATIONS:
        fitted = preparations.pipeline(name).fit(reviews)
        words[name] = [r.prepared for r in fitted.transform(reviews).select("prepared").collect()]
    assert words["reference"] == [["good"], ["say"], [""], ["good"]]
    assert words["negations"] == [["not", "good"], ["can't", "say", "no"], [""], ["good"]]
    assert words["word_pairs"] == [["not", "good", "not good"], ["can't", "say", "no", "can't say", "say no"], [""], ["good"]]
    assert words["headline"] == [["good", "buy"], ["say"], ["", ""], ["good", "great"]]
