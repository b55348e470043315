"""Label codings, record validation, splits and folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentiflow.functions.labels import class_name, stream_label, training_label
from sentiflow.operators import prepare, split
from sentiflow.plans import corpus_jobs
from sentiflow.plans.inputs import corpus
from sentiflow.schemas import REVIEW_FIELDS


def test_label_codings_edge_cases(spark):
    ratings = [1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0, None, float("nan")]
    df = spark.createDataFrame([(r,) for r in ratings], "overall double")
    got = df.select("overall", training_label("overall").alias("l"), stream_label("overall").alias("s"),
                    class_name(training_label("overall")).alias("n")).collect()
    table = [(r.l, r.s, r.n) for r in got]
    assert table[:7] == [(0, 0.0, "Negative"), (0, 0.0, "Negative"), (0, 0.0, "Negative"), (1, 2.0, "Neutral"),
                         (2, 1.0, "Positive"), (2, 1.0, "Positive"), (2, 1.0, "Positive")]
    assert table[7] == (None, 2.0, None)
    assert table[8][0] is None and table[8][2] is None


def test_class_names_for_unknown_codes(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (None,)], "p double")
    assert [r.n for r in df.select(class_name("p").alias("n")).collect()] == ["Negative", "Neutral", "Positive",
                                                                               None, None]


def test_prepare_keeps_empty_text_and_drops_missing(spark):
    rows = [("", 5.0), ("  ", 1.0), (None, 4.0), ("x", None), ("y", float("nan")), ("z", 2.5)]
    df = spark.createDataFrame(rows, "reviewText string, overall double")
    got = sorted((r.reviewText, r.label) for r in prepare.prepare_training(df).collect())
    assert got == [("", 2), ("  ", 0), ("z", 0)]


def test_validation_reasons_in_order(spark):
    rows = [(None, None), ("x", None), ("x", float("nan")), ("x", 0.5), ("x", 5.5), ("", 3.0)]
    df = spark.createDataFrame(rows, "reviewText string, overall double")
    reasons = [r.reason for r in df.select(prepare.validation_reason().alias("reason")).collect()]
    assert reasons == ["null_text", "null_rating", "null_rating", "rating_out_of_range", "rating_out_of_range", None]


def _split_map(df, col="split"):
    return {tuple(r[f] if not isinstance(r[f], list) else tuple(r[f]) for f in REVIEW_FIELDS): r[col]
            for r in df.collect()}


def test_hash_split_is_stable_under_repartition_and_order(spark, sf01):
    base = corpus(spark, sf01)
    a = split.hash_split(base, split.SPLIT_NAMES)
    b = split.hash_split(base.repartition(7).orderBy(F.rand(3)), split.SPLIT_NAMES)
    c = split.hash_split(base.limit(500), split.SPLIT_NAMES)
    ma, mb, mc = _split_map(a), _split_map(b), _split_map(c)
    assert ma == mb
    assert all(ma[k] == v for k, v in mc.items())


def test_split_shares_and_copies(spark):
    data_dir = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.1"
    df = corpus_jobs.split_corpus(spark, data_dir)
    total = df.count()
    assert total == corpus(spark, data_dir).count()
    shares = {r.split: r["count"] / total for r in df.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.8) < 0.02 and abs(shares["test1"] - 0.1) < 0.02 and abs(shares["test2"] - 0.1) < 0.02
    per_record = df.groupBy(*REVIEW_FIELDS).agg(F.countDistinct("split").alias("n"))
    assert per_record.where(F.col("n") > 1).count() == 0
    assert df.select(*REVIEW_FIELDS).exceptAll(corpus(spark, data_dir)).count() == 0


def test_random_split_is_disjoint_and_complete(spark, sf01):
    df = corpus_jobs.random_split(spark, sf01)
    original = corpus(spark, sf01)
    assert df.count() == original.count()
    assert df.select(*REVIEW_FIELDS).exceptAll(original).count() == 0
    assert original.exceptAll(df.select(*REVIEW_FIELDS)).count() == 0
    assert {r.part for r in df.select("part").distinct().collect()} == {0, 1, 2}


def test_folds_are_stable_and_balanced(spark):
    data_dir = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.1"
    folds = corpus_jobs.fold_assignment(spark, data_dir)
    n = folds.count()
    shares = [r["count"] / n for r in folds.groupBy("fold").count().collect()]
    assert len(shares) == 3 and all(0.31 <= s <= 0.36 for s in shares)
    again = split.assign_folds(corpus(spark, data_dir).repartition(5), 3)
    first = split.assign_folds(corpus(spark, data_dir), 3)
    assert first.exceptAll(again).count() == 0
