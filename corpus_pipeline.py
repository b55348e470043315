"""From raw documents to token ids: drop texts in no language, near-duplicates, repeats and benchmark passages.

Each stage takes the session, the documents that the stage before kept, and the data folder, and
returns a DataFrame.  All but the last return the columns of the documents.  ``run`` writes each
stage's result as Parquet under the shared checkpoint folder and hands it to the next.  Extra columns stay,
and an empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import byte_bpe, decontamination, language_id, repeats, simhash
from sentiflow.llm.frames import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages learned from the labelled ones.

    Those are texts without a letter, and texts that share no frequent letter sequence with any language.
    Where no document is labelled, every text with a letter stays.  Repeated rows are judged alike.
    """
    model = language_id.fit(docs.filter(~language_id.held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    found = language_id.identify(docs, model, name="found language")
    known = (F.col("found language.lang") != language_id.UNDETERMINED) & (F.col("found language.score") > 0)
    return found.filter(known).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    Rows that repeat an id and its text become one.  Documents without an id stay.  An id with several texts goes only if none of them leads its group.
    """
    leads = F.max(F.col("doc_id") == F.col("component_id")).alias("leads")
    ids = stored(simhash.near_duplicates(docs).groupBy("doc_id").agg(leads, (F.count("*") > 1).alias("repeated")), "near-duplicate-ids")
    others = ids.filter("not leads").select("doc_id").hint("shuffle_hash")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    if ids.filter("repeated").isEmpty():
        return kept
    return kept.withColumn("key of text", F.xxhash64("text")).dropDuplicates(["doc_id", "key of text"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds, and drop documents of which nothing remains."""
    found = repeats.remove_repeats(docs, name="found repeats")
    left = F.col("found repeats.text")
    text = F.when(left.isNotNull(), left).otherwise(F.col("text"))
    size = F.when(left.isNotNull(), F.length(left).cast("long")).otherwise(F.col("n_chars"))
    return found.filter(left.isNull() | (left != "")).withColumns({"text": text, "n_chars": size}).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_passages(docs, benchmark, name="found passages")
    return found.filter(~decontamination.contaminated("found passages")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to the very text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("decontamination", uncontaminated),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
