"""Training, tuning, evaluation and batch scoring jobs for the sentiment classifier.

Saved models live in a registry under the checkpoint folder, keyed by a fingerprint of the
corpus they were trained from; each save is a new committed version, and loaders take the
newest.  Jobs that need "the saved tuned model" load it, and run the tuning job first only when
no model for that corpus exists yet.
"""

from __future__ import annotations

import logging
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import __version__
from sentiflow.operators import evaluation, model, prepare, split, tuning
from sentiflow.operators.model import BASELINE, TUNED_WINNER
from sentiflow.plans.inputs import corpus
from sentiflow.session import fingerprint, shared_dir, write_report
from sentiflow.sources.store import latest_version, mark_committed, new_version_path
from sentiflow.sources.tables import CORPUS, table_path

log = logging.getLogger(__name__)

_TUNE_LOCK = threading.Lock()


def _registry(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where versions of model ``name`` for this corpus live; a new release starts a new folder."""
    key = f"{name}-{__version__}-{fingerprint(spark, table_path(data_dir, CORPUS))}"
    return shared_dir(spark, "models", key)


def save_version(spark: SparkSession, fitted: PipelineModel, data_dir: str, name: str) -> str:
    """Save a fitted pipeline as a new committed version of model ``name`` for this corpus."""
    path = new_version_path(_registry(spark, data_dir, name))
    model.save(fitted, path)
    mark_committed(spark, path)
    log.info("saved model %s to %s", name, path)
    return path


def split_rows(spark: SparkSession, data_dir: str, names=split.SPLIT_NAMES) -> DataFrame:
    """Corpus rows with their content-hash split (seed 42)."""
    return split.hash_split(corpus(spark, data_dir), names, seed=42)


def training_rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Train-split rows with text and label."""
    rows = split_rows(spark, data_dir).where(F.col("split") == "train")
    return prepare.prepare_training(rows, keep=keep)


def held_out_rows(spark: SparkSession, data_dir: str, name: str, names=split.SPLIT_NAMES,
                  keep: list[str] | None = None) -> DataFrame:
    rows = split_rows(spark, data_dir, names).where(F.col("split") == name)
    return prepare.prepare_training(rows, keep=keep)


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unpenalized baseline on the train split, save it, and score test1."""
    fitted = model.fit(training_rows(spark, data_dir), BASELINE)
    save_version(spark, fitted, data_dir, "baseline")
    test1 = held_out_rows(spark, data_dir, "test1", keep=["reviewerID", "asin"])
    scored = model.score(fitted, test1, probabilities=False)
    return scored.select("reviewerID", "asin", "reviewText", "label", "prediction")


def fit_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned-winner preset on the train split, save it, and score the validation split."""
    train = prepare.prepare_training(
        split_rows(spark, data_dir, split.VALIDATION_NAMES).where(F.col("split") == "train")
    )
    fitted = model.fit(train, TUNED_WINNER)
    save_version(spark, fitted, data_dir, "winner")
    validation = held_out_rows(spark, data_dir, "validation", split.VALIDATION_NAMES)
    scored = model.score(fitted, validation)
    return scored.select("reviewText", "label", "prob_negative", "prob_neutral", "prob_positive", "prediction")


def _tune(spark: SparkSession, data_dir: str, grid=None):
    train = split.assign_folds(split_rows(spark, data_dir).where(F.col("split") == "train"), num_folds=3)
    train = prepare.prepare_training(train, keep=["fold"])
    result = tuning.cross_validate(train, grid, num_folds=3, fold_col="fold")
    path = save_version(spark, result.model, data_dir, "tuned")
    test1_accuracy = tuning.accuracy_of(result.model, held_out_rows(spark, data_dir, "test1"))
    best = result.grid[result.best]
    write_report(spark, path, {"test1_accuracy": test1_accuracy, "num_features": best.num_features,
                               "reg_param": best.reg_param, "elastic_net_param": best.elastic_net_param,
                               "mean_cv_accuracy": result.mean_accuracy[result.best]})
    log.info("tuned model test1 accuracy: %s", test1_accuracy)
    return result, path


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the 27-candidate grid with three fixed folds, refit and save the best."""
    with _TUNE_LOCK:
        result, _ = _tune(spark, data_dir)
    rows = [
        (s.num_features, float(s.reg_param), float(s.elastic_net_param), float(acc), i == result.best)
        for i, (s, acc) in enumerate(zip(result.grid, result.mean_accuracy))
    ]
    schema = "num_features int, reg_param double, elastic_net_param double, mean_accuracy double, is_best boolean"
    return spark.createDataFrame(rows, schema)


def load_tuned_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved tuned model for this corpus, tuning one first if none exists."""
    with _TUNE_LOCK:
        path = latest_version(spark, _registry(spark, data_dir, "tuned"))
        if path is None:
            _, path = _tune(spark, data_dir)
    return model.load(path)


def train_validation_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every grid candidate on train, score it on validation, keep and save the best."""
    names = split.VALIDATION_NAMES
    train = held_out_rows(spark, data_dir, "train", names)
    validation = held_out_rows(spark, data_dir, "validation", names)
    result = tuning.tune_on_validation(train, validation)
    path = save_version(spark, result.model, data_dir, "validation_tuned")
    test_accuracy = tuning.accuracy_of(result.model, held_out_rows(spark, data_dir, "test", names))
    write_report(spark, path, {"test_accuracy": test_accuracy, "candidate": result.best,
                               "val_accuracy": result.val_accuracy[result.best]})
    log.info("validation-tuned model test accuracy: %s", test_accuracy)
    rows = [
        (i, s.num_features, float(s.reg_param), float(s.elastic_net_param), float(acc), i == result.best)
        for i, (s, acc) in enumerate(zip(result.grid, result.val_accuracy))
    ]
    schema = ("candidate int, num_features int, reg_param double, elastic_net_param double, "
              "val_accuracy double, is_best boolean")
    return spark.createDataFrame(rows, schema)


def evaluate_held_out_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the saved tuned model on test1 and test2."""
    fitted = load_tuned_model(spark, data_dir)
    held = prepare.prepare_training(
        split_rows(spark, data_dir).where(F.col("split").isin("test1", "test2")), keep=["split"]
    )
    scored = model.score(fitted, held, probabilities=False)
    per_split = evaluation.split_accuracy(scored, "split")
    both = spark.createDataFrame([("test1",), ("test2",)], "split string")
    return both.join(per_split, "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.col("accuracy").cast("double"),
    )


def batch_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities and predicted class for every corpus review with text (saved tuned model)."""
    fitted = load_tuned_model(spark, data_dir)
    scored = model.score(fitted, corpus(spark, data_dir).select("reviewerID", "asin", "reviewText"))
    return scored.select("reviewerID", "asin", "reviewText", "prob_negative", "prob_neutral", "prob_positive",
                         "prediction")


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned-winner model, load it back, and score the test split with both."""
    train = prepare.prepare_training(
        split_rows(spark, data_dir, split.VALIDATION_NAMES).where(F.col("split") == "train")
    )
    fitted = model.fit(train, TUNED_WINNER)
    path = save_version(spark, fitted, data_dir, "roundtrip")
    loaded = model.load(path)
    test = split_rows(spark, data_dir, split.VALIDATION_NAMES).where(
        (F.col("split") == "test") & F.col("reviewText").isNotNull()
    ).select("reviewText")
    before = model.score(fitted, test).select(
        "reviewText",
        F.col("prediction").alias("prediction_before"),
        F.array("prob_negative", "prob_neutral", "prob_positive").alias("__pb"),
    )
    both = model.score(loaded, before)
    diff = F.greatest(*[F.abs(F.col("__pb")[i] - F.col(c))
                        for i, c in enumerate(["prob_negative", "prob_neutral", "prob_positive"])])
    return both.select("reviewText", "prediction_before", F.col("prediction").alias("prediction_after"),
                       diff.cast("double").alias("max_prob_diff"))
