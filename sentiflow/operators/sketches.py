"""Frequent words of the corpus, counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.features import filtered_words


def frequent_terms(df: DataFrame, min_share: float = 0.005, text_col: str = "reviewText") -> DataFrame:
    """Words in at least ``min_share`` of the documents, with their document frequency.

    Documents are rows with non-null text; a word counts once per document; the empty word is ignored.
    Counts are combined within each task before the shuffle, so a common word reaches the reducer as one
    row per task.
    """
    docs = filtered_words(df.select(text_col), text_col, "__f").select(F.array_distinct("__f").alias("__w"))
    n_docs = df.where(F.col(text_col).isNotNull()).count()
    counts = docs.select(F.explode("__w").alias("token")).where(F.col("token") != "").groupBy("token")
    return counts.agg(F.count(F.lit(1)).alias("approx_doc_freq")).where(F.col("approx_doc_freq") >= F.lit(min_share * n_docs))
