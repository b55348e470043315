"""Report edge cases on built prediction rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sentiflow.operators import reports
from sentiflow.schemas import PREDICTION_SCHEMA
from sentiflow.sources import store
from sentiflow.streaming import store_streams
from sentiflow.streaming.runner import run_available_now

UTC = dt.timezone.utc


def _docs(spark, rows):
    """Prediction documents from (id, class, rating, scoring time) tuples; other fields null."""
    full = [(i, None, "P1", None, None, None, r, None, p, t) for i, p, r, t in rows]
    return spark.createDataFrame(full, PREDICTION_SCHEMA)


def test_rolling_window_spans_calendar_days(spark):
    def day(d: int) -> dt.datetime:
        return dt.datetime(2024, 3, d, 12, tzinfo=UTC)

    rows = [("a", 2.0, 5.0, day(1)), ("b", 0.0, 1.0, day(7)), ("c", 2.0, 5.0, day(8)), ("d", 9.0, 5.0, day(20))]
    out = {r.date: (r.n_scored_7d, r.n_negative_7d, r.n_positive_7d, r.positive_share_7d)
           for r in reports.rolling_sentiment(_docs(spark, rows)).collect()}
    assert out == {"2024-03-01": (1, 0, 1, 1.0), "2024-03-07": (2, 1, 1, 0.5), "2024-03-08": (2, 1, 1, 0.5),
                   "2024-03-20": (0, 0, 0, None)}


def test_empty_micro_batches_write_nothing(spark):
    work = tempfile.mkdtemp(prefix="sentiflow-empty-")
    folder = f"{work}/in"
    spark.createDataFrame([], PREDICTION_SCHEMA).write.parquet(folder)
    src = spark.readStream.schema(PREDICTION_SCHEMA).parquet(folder)
    run_available_now(store_streams.store_stream(src, f"{work}/store", f"{work}/audit", f"{work}/ck"))
    assert store.committed_batches(spark, f"{work}/store") == []
    assert store.committed_batches(spark, f"{work}/audit") == []


def test_top_negative_products_ranks_and_thresholds(spark):
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for product, n, neg in (("A", 20, 10), ("B", 25, 10), ("C", 19, 19), ("D", 20, 10)):
        rows += [(f"{product}{i}", 0.0 if i < neg else 2.0, 3.0, base, product) for i in range(n)]
    full = [(i, None, prod, None, None, None, r, None, p, t) for i, p, r, t, prod in rows]
    docs = spark.createDataFrame(full, PREDICTION_SCHEMA)
    top = [(r.rank, r.product_id, r.n_scored) for r in reports.top_negative_products(docs).orderBy("rank").collect()]
    assert top == [(1, "A", 20), (2, "D", 20), (3, "B", 25)]
    assert reports.top_negative_products(docs.where(F.lit(False))).count() == 0


def test_daily_counts_sum_to_the_overall_counts(spark, odd):
    from sentiflow.plans.inputs import predictions

    docs = predictions(spark, odd)
    overall = {r.predicted_sentiment: r["count"] for r in reports.class_counts(docs).collect()}
    daily = reports.daily_sentiment(docs).agg(F.sum("negative"), F.sum("neutral"), F.sum("positive")).first()
    assert tuple(daily) == (overall.get(0.0, 0), overall.get(1.0, 0), overall.get(2.0, 0))
    long = reports.daily_class_counts(docs).groupBy("predicted_sentiment").agg(F.sum("count").alias("n"))
    assert {r.predicted_sentiment: r.n for r in long.collect()} == overall


def test_negative_alerts_compare_with_the_previous_seven_days(spark):
    def at(day: int) -> dt.datetime:
        return dt.datetime(2024, 3, day, 9, tzinfo=UTC)

    rows = []
    # Made-up prediction rows for the test: product P1 is mostly positive, then turns negative.
    for day, classes in ((1, [2.0, 2.0, 2.0, 0.0]), (5, [2.0, 2.0]), (9, [0.0, 0.0, 2.0]), (20, [0.0])):
        rows += [(f"{day}-{i}", c, 5.0, at(day), "P1") for i, c in enumerate(classes)]
    full = [(i, None, prod, None, None, None, r, None, p, t) for i, p, r, t, prod in rows]
    out = {r.date: (r.n_scored, r.negative_share, r.prior_negative_share, r.alert)
           for r in reports.product_daily_negative_alerts(spark.createDataFrame(full, PREDICTION_SCHEMA)).collect()}
    assert out["2024-03-01"] == (4, 0.25, None, False)
    assert out["2024-03-05"] == (2, 0.0, 0.25, False)
    assert out["2024-03-09"][:3] == (3, 2 / 3, 0.0) and out["2024-03-09"][3] is True
    assert out["2024-03-20"] == (1, 1.0, None, False)
