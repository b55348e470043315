"""Looking at a classifier: words that move it, labels that it contradicts, and how it does on later years."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.labels import CLASS_NAMES
from sentiflow.functions.time import utc_date_of_epoch_seconds
from sentiflow.operators import features, model
from sentiflow.operators.model import TUNED_WINNER, ModelSettings

PROBABILITIES = ("prob_negative", "prob_neutral", "prob_positive")


def word_effects(fitted: PipelineModel, training: DataFrame, least_rows: int = 20, k: int = 20) -> DataFrame:
    """For each label, the ``k`` words that raise its score most: label, rank, token, doc_freq, effect.

    A class's score is the log of its probability less the mean of the three logs.  One more occurrence of a word
    raises it by the same amount in every text: the word's weight times the class's coefficient, less the mean of the
    three coefficients.  The words come from the training rows, if ``least_rows`` of them hold the word.  The table of
    effects has a row for each feature bucket, which the model's width fixes, so it is broadcast.
    """
    hashing, idf, regression = fitted.stages[-3], fitted.stages[-2], fitted.stages[-1]
    weights = regression.coefficientMatrix.toArray()
    effects = (weights - weights.mean(axis=0)) * idf.idf.toArray()
    by_bucket = training.sparkSession.createDataFrame([(i, [float(x) for x in e]) for i, e in enumerate(effects.T)], "bucket int, effects array<double>")

    words = features.filtered_words(training, out="filtered").select(F.explode(F.array_distinct("filtered")).alias("token"))
    known = words.where("token <> ''").groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq")).where(F.col("doc_freq") >= least_rows)
    hashing = features.hashing_tf("word", "vector", hashing.getNumFeatures())
    buckets = features.explode_vector(hashing.transform(known.withColumn("word", F.array("token"))), "vector", ["token", "doc_freq"])
    found = buckets.join(F.broadcast(by_bucket), "bucket").select("token", "doc_freq", F.posexplode("effects").alias("label", "effect"))
    best = Window.partitionBy("label").orderBy(F.desc("effect"), "token")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("label", "rank", "token", "doc_freq", "effect")


def scores_by_fold(rows: DataFrame, folds: int, settings: ModelSettings = TUNED_WINNER) -> DataFrame:
    """All rows with class probabilities by a model that was fitted on the other folds (column ``fold``) only."""
    scored = None
    for fold in range(folds):
        fitted = model.fit(rows.where(F.col("fold") != fold), settings)
        part = model.score(fitted, rows.where(F.col("fold") == fold))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def suggest_labels(scored: DataFrame) -> DataFrame:
    """Add ``suggested_label`` where the probabilities contradict ``label``.

    A class's bar is its mean probability over the rows labelled with it.  A row whose own label is below its bar
    gets the most probable other class that reaches its own bar, the lower one of equals; other rows get null.
    """
    means = scored.agg(*(F.avg(F.when(F.col("label") == c, F.col(p))).alias(p) for c, p in enumerate(PROBABILITIES))).first()
    bars = [F.lit(means[p]).cast("double") for p in PROBABILITIES]
    reaches = [F.when((F.col("label") != c) & (F.col(p) >= bar), F.struct(F.col(p).alias("p"), F.lit(-c).alias("c"))) for c, (p, bar) in enumerate(zip(PROBABILITIES, bars))]
    below = F.coalesce(*(F.when(F.col("label") == c, F.col(p) < bar) for c, (p, bar) in enumerate(zip(PROBABILITIES, bars))))
    return scored.withColumn("suggested_label", F.when(below, -F.greatest(*reaches)["c"]).cast("int"))


def yearly_rows(prepared: DataFrame) -> DataFrame:
    """Year, label and word counts of each row that has a review time; ``prepared`` has text, label and unixReviewTime."""
    dated = prepared.where(F.col("unixReviewTime").isNotNull()).withColumn("year", F.year(utc_date_of_epoch_seconds("unixReviewTime")))
    return features.term_frequency_vectors(dated.select("year", "label", "reviewText")).select("year", "label", "rawFeatures")


def walk_forward(rows: DataFrame, settings: ModelSettings = TUNED_WINNER) -> list[tuple]:
    """For each year but the first: year, rows before and in it, and the accuracies of the commonest label and of a model.

    ``rows`` come from ``yearly_rows``, written once.  The model knows the earlier years only.  Document frequencies
    are counted once for each year and summed, so that no year's texts are read again to weight their words.
    """
    sizes: dict[int, np.ndarray] = {}
    for r in rows.groupBy("year", "label").count().collect():  # three rows a year
        sizes.setdefault(r.year, np.zeros(len(CLASS_NAMES), np.int64))[r.label] += r["count"]
    years, out = sorted(sizes), []
    frequency, before = np.zeros(settings.num_features), np.zeros(len(CLASS_NAMES), np.int64)
    for last, year in zip(years, years[1:]):
        frequency += np.array(IDF(inputCol="rawFeatures").fit(rows.where(F.col("year") == last)).docFreq, float)
        before += sizes[last]
        idf = np.log((int(before.sum()) + 1) / (frequency + 1))
        weigh = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="rawFeatures", outputCol="features")
        fitted = model.logistic_regression(settings).fit(weigh.transform(rows.where(F.col("year") < year)))
        tested = fitted.transform(weigh.transform(rows.where(F.col("year") == year)))
        correct, n = tested.where(F.col("prediction") == F.col("label")).count(), int(sizes[year].sum())
        out.append((year, int(before.sum()), n, int(sizes[year][before.argmax()]) / n, correct / n))
    return out
