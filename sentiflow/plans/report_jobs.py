"""Jobs over the prediction store: the dashboards' reports, quality metrics and store upkeep."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import complaints, evaluation, reports
from sentiflow.plans.inputs import predictions
from sentiflow.schemas import PREDICTION_FIELDS
from sentiflow.sources.store import stored, table_home, write_version

log = logging.getLogger(__name__)

# ISO 8601 with microseconds and a numeric UTC offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def report_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per predicted class, for the live dashboard."""
    return reports.class_counts(predictions(spark, data_dir))


def report_overall_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per class ordered by class code, null first."""
    return reports.overall_sentiment(predictions(spark, data_dir))


def report_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC scoring day: negative, neutral and positive counts, ordered by day."""
    return reports.daily_sentiment(predictions(spark, data_dir))


def daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_class_counts(predictions(spark, data_dir))


def daily_nested_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_nested_counts(predictions(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_share(predictions(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy(predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(predictions(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.precision_recall(predictions(spark, data_dir))


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.daily_accuracy(predictions(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.batch_audit(predictions(spark, data_dir))


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_sentiment(predictions(spark, data_dir))


def top_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_negative_products(predictions(spark, data_dir), k=10, min_scored=20)


def rolling_sentiment_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_sentiment(predictions(spark, data_dir), days=7)


def dedupe_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse retried copies and write the result as a new committed version of the store."""
    root = table_home(spark, data_dir, "deduplicated_store")
    path = write_version(reports.dedupe_predictions(predictions(spark, data_dir)), root)
    log.info("deduplicated store written to %s", path)
    return spark.read.parquet(path).select("_id", *PREDICTION_FIELDS)


def export_lines(df: DataFrame) -> DataFrame:
    """One JSON object per document: non-null columns only, timestamps as ISO 8601 in UTC."""
    options = {"timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC", "ignoreNullFields": "true"}
    return df.select(F.to_json(F.struct(*df.columns), options).alias("value"))


def export_predictions_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON lines, replacing the earlier export for readers; returns each document's id and line."""
    out = write_version(export_lines(predictions(spark, data_dir)), table_home(spark, data_dir, "predictions_jsonl"), "text")
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$._id").alias("_id"), F.col("value").alias("line"))


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the words that set its negative reviews apart from those of all other products."""
    once = reports.dedupe_predictions(predictions(spark, data_dir))
    negative = once.where("predicted_sentiment = 0 AND product_id IS NOT NULL AND review_text IS NOT NULL")
    return complaints.distinctive_words(stored(negative.select("product_id", "review_text"), "negative-reviews"))


def rating_sentiment_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how often the predicted sentiment contradicts the star rating."""
    return reports.rating_disagreement(predictions(spark, data_dir))


def weekly_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and week: negative share of scored predictions and its week-on-week change."""
    return reports.weekly_product_sentiment(predictions(spark, data_dir))


def product_daily_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day: negative share against the previous seven days, with an alert flag."""
    return reports.product_daily_negative_alerts(predictions(spark, data_dir))
