"""Every job that has a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest


def test_nested_daily_counts_pivot_to_the_daily_report(spark, odd):
    from sentiflow.operators import reports
    from sentiflow.plans.inputs import predictions

    docs = predictions(spark, odd)
    pivoted = reports.nested_to_daily(reports.daily_nested_counts(docs))
    direct = reports.daily_sentiment(docs)
    assert sorted(pivoted.collect(), key=str) == sorted(direct.collect(), key=str)
    total = reports.daily_nested_counts(docs).selectExpr("aggregate(sentiments, 0L, (a, s) -> a + s.count) AS n")
    assert total.groupBy().sum("n").first()[0] == docs.count()
