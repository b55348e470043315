"""Streaming jobs: stream equals batch, restarts and replayed batches add nothing."""

from __future__ import annotations

import collections
import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentiflow.operators import model, prepare, reports
from sentiflow.plans.inputs import corpus, predictions
from sentiflow.schemas import PREDICTION_SCHEMA
from sentiflow.sources import store
from sentiflow.sources.tables import stream_parquet
from sentiflow.streaming import store_streams
from sentiflow.streaming.runner import run_available_now


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="sentiflow-stream-test-")


def _write_parts(df, folder: str, parts: int, order: str | None = None) -> None:
    """Write a table as ``parts`` files in one folder, so a file stream sees several batches.

    With ``order``, each file holds a range of that column and the files are written one after
    another, so a file stream (which reads files by modification time) sees the ranges in order.
    """
    if not order:
        df.repartition(parts).write.parquet(folder)
        return
    import time

    ranked = df.withColumn("__q", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for q in range(1, parts + 1):
        ranked.where(F.col("__q") == q).drop("__q").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_store_delivery_survives_restart(spark, odd):
    work = _scratch()
    docs = predictions(spark, odd)
    first, second = docs.randomSplit([0.5, 0.5], seed=1)
    _write_parts(first, f"{work}/in/a", 2)
    src = spark.readStream.schema(PREDICTION_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{work}/in")
    run_available_now(store_streams.store_stream(src, f"{work}/store", f"{work}/audit", f"{work}/ck"))
    _write_parts(second, f"{work}/in/b", 2)
    src = spark.readStream.schema(PREDICTION_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{work}/in")
    run_available_now(store_streams.store_stream(src, f"{work}/store", f"{work}/audit", f"{work}/ck"))
    stored = store.read_batches(spark, f"{work}/store").select(*[f.name for f in PREDICTION_SCHEMA.fields])
    assert stored.count() == docs.count()
    assert stored.exceptAll(docs).count() == 0 and docs.exceptAll(stored).count() == 0
    audit = store.read_batches(spark, f"{work}/audit").collect()
    assert len(audit) == 4
    assert sum(r.n_rows for r in audit) == docs.count()
    assert len({r.batch_id for r in audit}) == 4


def test_replayed_batch_id_adds_nothing(spark):
    work = _scratch()
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert store.write_batch_once(rows, f"{work}/out", 7) is True
    assert store.write_batch_once(rows, f"{work}/out", 7) is False
    assert store.write_batch_once(rows.limit(1), f"{work}/out", 8) is True
    assert store.read_batches(spark, f"{work}/out").count() == 3
    assert store.committed_batches(spark, f"{work}/out") == [7, 8]


def test_batch_stopped_before_its_commit_is_replaced(spark, monkeypatch):
    work = _scratch()
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")

    def stop(*_):
        raise RuntimeError("stopped between write and commit")

    with monkeypatch.context() as patched:
        patched.setattr(store, "write_text_file", stop)
        with pytest.raises(RuntimeError):
            store.write_batch_once(rows, f"{work}/out", 3)
    assert store.read_batches(spark, f"{work}/out") is None
    assert store.write_batch_once(rows, f"{work}/out", 3) is True
    assert sorted(r.k for r in store.read_batches(spark, f"{work}/out").collect()) == [1, 2]
    assert store.read_latest_batch(spark, f"{work}/out").count() == 2


def test_live_counts_grow_and_end_at_the_batch_report(spark, odd):
    work = _scratch()
    _write_parts(predictions(spark, odd), f"{work}/in", 3)
    src = stream_parquet(spark, f"{work}/in", PREDICTION_SCHEMA, max_files_per_trigger=1)
    run_available_now(store_streams.live_class_counts(src, f"{work}/state", f"{work}/ck"))
    ids = store.committed_batches(spark, f"{work}/state")
    assert len(ids) == 3
    previous: dict = {}
    for bid in ids:
        state = {r.predicted_sentiment: r["count"] for r in
                 store.read_batch(spark, f"{work}/state", bid).collect()}
        assert all(state.get(k, 0) >= v for k, v in previous.items())
        previous = state
    final = {r.predicted_sentiment: r["count"] for r in store.read_latest_batch(spark, f"{work}/state").collect()}
    batch = {r.predicted_sentiment: r["count"] for r in reports.class_counts(predictions(spark, odd)).collect()}
    assert final == batch


@pytest.fixture(scope="module")
def small_model(spark, sf001):
    train = prepare.prepare_training(corpus(spark, sf001))
    return model.fit(train, model.TUNED_WINNER)
