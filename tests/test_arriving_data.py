"""Mistyped fields, reconciliation, the latest reviews, and written tables that replace earlier ones."""

from __future__ import annotations

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import reports
from sentiflow.plans import corpus_jobs
from sentiflow.plans.inputs import predictions
from sentiflow.schemas import FEED_SCHEMA, PREDICTION_SCHEMA
from sentiflow.session import fresh_dir
from sentiflow.sources import store
from sentiflow.sources.tables import stream_parquet
from sentiflow.streaming import store_streams
from sentiflow.streaming.runner import run_available_now


def topic(spark, payloads):
    rows = [(None, p.encode() if isinstance(p, str) else p, "reviews", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_reviews_do_not_depend_on_arrival(spark, odd, seed):
    table = predictions(spark, odd)
    copies = table.orderBy(F.desc_nulls_last("prediction_timestamp")).limit(30).withColumn("_id", F.concat(F.lit("0"), "_id"))
    rows = table.union(copies)  # later copies under smaller ids
    folder = fresh_dir(spark, "arrivals")
    for part in random.Random(seed).sample(range(4), 4):
        rows.where(F.pmod(F.xxhash64("_id"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        run_available_now(store_streams.live_recent_reviews(stream_parquet(spark, f"{folder}/in", PREDICTION_SCHEMA), f"{folder}/state", f"{folder}/checkpoint"))
    assert store.committed_batches(spark, f"{folder}/state") == [0, 1, 2, 3]
    found = store.read_latest_batch(spark, f"{folder}/state")
    names = ["_id", *(c for c in PREDICTION_SCHEMA.names if c != "_id")]
    groups = {}
    for row in rows.select(names).collect():
        groups.setdefault(repr(row[1:]), []).append(row._id)
    times = {repr(r[1:]): r.prediction_timestamp for r in rows.select(names).collect()}
    latest = sorted(((min(ids), times[key]) for key, ids in groups.items()), key=lambda r: (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[0]))[:20]
    assert {(r._id, r.prediction_timestamp) for r in found.collect()} == set(latest)
    assert reports.latest_reviews(rows.limit(0)).count() == 0


def test_merged_corpus_counts_lines_of_either_folder(spark):
    # Made-up records: one in both folders written differently, one only archived, lines that are no objects.
    folder = fresh_dir(spark, "lines")
    record = {"reviewerID": "A1", "reviewText": "é x", "helpful": [0, 1], "overall": 4.0}
    spark.createDataFrame([(json.dumps(record),), (json.dumps(record),), ("{}",)], "value string").write.text(f"{folder}/corpus")
    lines = [json.dumps(dict(reversed(record.items()), extra=[1]), ensure_ascii=False), '{"reviewText": "new", "overall": "5"}', "[1]", "null", '{"reviewText": "cut']
    merged, set_aside = corpus_jobs.corpus_from_lines(f"{folder}/corpus", spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {(r.reviewerID, r.reviewText, r.overall, r.n_corpus, r.n_archive) for r in merged.collect()} == {
        ("A1", "é x", 4.0, 2, 1), (None, "new", None, 0, 1), (None, None, None, 1, 0)}
    assert {r.line for r in set_aside.collect()} == set(lines[2:])


def test_a_second_run_replaces_what_readers_see(spark, odd):
    first = corpus_jobs.refresh_corpus_from_archive(spark, odd)
    home = store.table_home(spark, odd, "merged_corpus")
    before = store.latest_version(spark, home)
    second = corpus_jobs.refresh_corpus_from_archive(spark, odd)
    after = store.latest_version(spark, home)
    assert before != after and before in first.inputFiles()[0] and after in second.inputFiles()[0]
    assert first.count() == second.count() == second.select(*itertools.islice(second.columns, 9)).distinct().count()
    assert second.agg(F.sum("n_corpus")).first()[0] == spark.read.parquet(f"{odd}/review_corpus.parquet").count()
