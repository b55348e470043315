"""Streaming jobs over the prediction store: delivery, per-batch audit and live reports.

Live reports are streaming aggregates in complete mode: after every micro-batch the whole
current result is written as that batch's committed folder, and readers take the newest one.
The state is one row per class or per day, so it stays small without a watermark.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sentiflow.functions.labels import training_label
from sentiflow.functions.time import utc_day_of_timestamp
from sentiflow.operators.reports import latest_reviews
from sentiflow.sources.document_store import DocumentStore
from sentiflow.sources.store import latest_batch, read_batch, write_batch_once

log = logging.getLogger(__name__)


def store_stream(predictions: DataFrame, store_root: str, audit_root: str, checkpoint: str) -> DataStreamWriter:
    """Deliver prediction documents to the store, one folder per non-empty micro-batch.

    Empty batches write nothing; a batch id already committed is skipped, so a re-run batch
    replaces nothing and adds nothing.  Each written batch gets an audit row (batch_id, n_rows).
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            n_rows = batch.count()
            log.info("batch %s: %s rows", batch_id, n_rows)
            if n_rows == 0:
                return
            write_batch_once(batch, store_root, batch_id)
            audit = batch.sparkSession.createDataFrame([(int(batch_id), int(n_rows))], "batch_id bigint, n_rows bigint")
            write_batch_once(audit, audit_root, batch_id)
        finally:
            batch.unpersist()

    return predictions.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)


def document_stream(predictions: DataFrame, documents: DocumentStore, checkpoint: str) -> DataStreamWriter:
    """Put prediction documents into a document store; an empty micro-batch writes nothing."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            documents.put(batch, batch_id)

    return predictions.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)


def _publish_complete(result: DataFrame, state_root: str, checkpoint: str) -> DataStreamWriter:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, state_root, batch_id)

    return result.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)


def live_class_counts(predictions: DataFrame, state_root: str, checkpoint: str) -> DataStreamWriter:
    """Running count per predicted class value."""
    counts = predictions.groupBy("predicted_sentiment").agg(F.count(F.lit(1)).alias("count"))
    return _publish_complete(counts, state_root, checkpoint)


def live_daily_sentiment(predictions: DataFrame, state_root: str, checkpoint: str) -> DataStreamWriter:
    """Running negative / neutral / positive counts per UTC scoring day."""
    p = F.col("predicted_sentiment")
    daily = predictions.groupBy(utc_day_of_timestamp("prediction_timestamp").alias("date")).agg(
        F.count_if(p == 0).alias("negative"), F.count_if(p == 1).alias("neutral"), F.count_if(p == 2).alias("positive")
    )
    return _publish_complete(daily, state_root, checkpoint)


def running_accuracy(predictions: DataFrame, state_root: str, checkpoint: str) -> DataStreamWriter:
    """Running accuracy of stored predictions against rating-derived labels (one row)."""
    label = training_label("rating")
    p = F.col("predicted_sentiment")
    scored = label.isNotNull() & p.isNotNull()
    agg = predictions.agg(F.count_if(scored).alias("n_rows"), F.count_if(scored & (p == label)).alias("n_correct"))
    result = agg.withColumn(
        "accuracy", F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).cast("double")
    )
    return _publish_complete(result, state_root, checkpoint)


def live_product_sentiment(predictions: DataFrame, state_root: str, checkpoint: str) -> DataStreamWriter:
    """Running per-product row and class counts, for a product dashboard.

    The state holds one row per product, so it grows with the catalogue, not with the reviews.
    Each micro-batch publishes the whole table; for a catalogue of millions, an update-mode
    query into a merge-capable table would publish only the products that changed.
    """
    p = F.col("predicted_sentiment")
    per_product = predictions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p == 0).alias("n_negative"),
        F.count_if(p == 1).alias("n_neutral"),
        F.count_if(p == 2).alias("n_positive"),
    )
    return _publish_complete(per_product, state_root, checkpoint)


def live_recent_reviews(predictions: DataFrame, state_root: str, checkpoint: str, n: int = 20) -> DataStreamWriter:
    """The latest ``n`` reviews, published as a whole after every micro-batch.

    The only state is the list itself: each batch's own latest reviews are merged with it, so it stays as small as
    it is shown, and a restart goes on with the last published list.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows, previous = latest_reviews(batch, n), latest_batch(batch.sparkSession, state_root, before=batch_id)
        if previous is not None:
            rows = latest_reviews(rows.unionByName(read_batch(batch.sparkSession, state_root, previous)), n)
        write_batch_once(rows, state_root, batch_id)

    return predictions.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
