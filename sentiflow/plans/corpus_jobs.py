"""Jobs over the review corpus: preparation, splits, features, profiles and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions.json import is_json_object_text, is_strict_json
from sentiflow.functions.text import strip_whitespace
from sentiflow.operators import corpus_stats, features, near_duplicates, prepare, sketches, split
from sentiflow.operators.messages import decoded_fields, publish_values
from sentiflow.plans.inputs import corpus
from sentiflow.schemas import REVIEW_FIELDS, REVIEW_SCHEMA
from sentiflow.session import fresh_dir, write_report
from sentiflow.sources.jsonl import read_jsonl
from sentiflow.sources.store import latest_version, read_batches, table_home, write_version

log = logging.getLogger(__name__)


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, rating and three-class label of every record that has both text and label."""
    return prepare.prepare_training(corpus(spark, data_dir))


def label_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct rating: rows, training label, the alternative stream coding and class name."""
    return prepare.label_codings(corpus(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus column: rows, nulls and empty-or-blank strings."""
    return prepare.null_profile(corpus(spark, data_dir))


def validate_corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the first training rule it breaks; passing and failing rows are written
    to a clean and a quarantine table (one pass, one folder per outcome)."""
    out = fresh_dir(spark, "validated")
    checked = prepare.validate_records(corpus(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).select(*REVIEW_FIELDS, "reason")


def dedupe_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with their copy counts, written as the clean corpus."""
    out = fresh_dir(spark, "clean_corpus")
    prepare.dedupe_records(corpus(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*REVIEW_FIELDS, "n_copies")


def corpus_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as JSON lines, replacing the earlier ones for readers, and read it back with the declared schema."""
    return read_jsonl(spark, write_version(corpus(spark, data_dir), table_home(spark, data_dir, "corpus_jsonl"), "json"), REVIEW_SCHEMA)


def corpus_from_lines(lines: str, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a folder of corpus lines with archived lines (column ``line``), and the lines that are no JSON objects.

    Each distinct record comes once, with ``n_corpus`` and ``n_archive``, the lines of either folder that hold it.
    Lines that differ only in key order, escapes or unknown keys are one record.
    """
    usable = is_strict_json(strip_whitespace("line")) & is_json_object_text(strip_whitespace("line"))
    checked = archive.select("line", F.coalesce(usable, F.lit(False)).alias("usable"))
    counted = lambda df, *counts: df.select(*REVIEW_FIELDS, *(F.lit(n).cast("long").alias(c) for n, c in zip(counts, ("n_corpus", "n_archive"))))
    both = counted(read_jsonl(archive.sparkSession, lines), 1, 0).union(counted(decoded_fields(checked.where("usable"), F.col("line")), 0, 1))
    merged = both.groupBy(*REVIEW_FIELDS).agg(F.sum("n_corpus").alias("n_corpus"), F.sum("n_archive").alias("n_archive"))
    return merged, checked.where(~F.col("usable")).select("line")


def refresh_corpus_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the corpus from its JSON lines and those archived from the topic, each record once.

    Readers of the merged corpus see the new version once it is complete.  Lines of the archive that are no review
    objects are kept in a table of their own.
    """
    from sentiflow.plans.stream_jobs import archive_feed

    corpus_json_roundtrip(spark, data_dir)
    lines = latest_version(spark, table_home(spark, data_dir, "corpus_jsonl"))
    archived = read_batches(spark, archive_feed(spark, data_dir), "line string", "text")
    archived = spark.createDataFrame([], "line string") if archived is None else archived.select("line")
    merged, set_aside = corpus_from_lines(lines, archived)
    write_version(set_aside, table_home(spark, data_dir, "unusable_archive_lines"))
    path = write_version(merged, table_home(spark, data_dir, "merged_corpus"), "json")
    return read_jsonl(spark, path, T.StructType([*REVIEW_SCHEMA.fields, T.StructField("n_corpus", T.LongType()), T.StructField("n_archive", T.LongType())]))


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/10/10 into train, test1 and test2 by content hash (seed 42) and write each split
    as its own JSON-lines folder, replacing the earlier splits for readers; row counts per split are observed during the write."""
    obs = Observation("split_counts")
    labelled = split.hash_split(corpus(spark, data_dir), split.SPLIT_NAMES, seed=42)
    observed = labelled.observe(
        obs, *[F.count_if(F.col("split") == name).alias(name) for name in split.SPLIT_NAMES]
    )
    out = write_version(observed, table_home(spark, data_dir, "splits"), "json", partition_by=["split"])
    write_report(spark, out, {"rows_per_split": obs.get})
    log.info("split row counts: %s", obs.get)
    schema = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("split", T.StringType())])
    return read_jsonl(spark, out, schema)


def reproducible_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with train / validation / test from a content hash and seed 42."""
    return split.hash_split(corpus(spark, data_dir), split.VALIDATION_NAMES, seed=42)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with part 0, 1 or 2 drawn at random with weights 0.8/0.1/0.1 and seed 42."""
    return split.random_split_column(corpus(spark, data_dir), split.DEFAULT_WEIGHTS, seed=42)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a stable cross-validation fold in {0, 1, 2}."""
    folded = split.assign_folds(corpus(spark, data_dir), num_folds=3)
    return prepare.prepare_training(folded, keep=["fold"]).select("reviewText", "overall", "label", "fold")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's word list for every record with text."""
    return features.tokenize(corpus(spark, data_dir).select("reviewText")).select("reviewText", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists minus the 181 English stop words, order and repeats kept."""
    return features.filtered_words(corpus(spark, data_dir).select("reviewText")).select("reviewText", "filtered")


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reviewText, bucket, tf) over 10,000 hashed buckets for every distinct text."""
    return features.hashed_term_frequency(corpus(spark, data_dir)).select(
        "reviewText", F.col("bucket").cast("int"), F.col("tf").cast("double")
    )


def _idf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_training(corpus(spark, data_dir))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF per bucket over the labelled rows (one document per row)."""
    model = features.fit_idf_model(_idf_documents(spark, data_dir))
    return features.idf_table(spark, model)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reviewText, bucket, tf, weight) for the distinct texts of the labelled rows."""
    docs = _idf_documents(spark, data_dir)
    idf = features.idf_table(spark, features.fit_idf_model(docs))
    tf = features.hashed_term_frequency(docs)
    return features.tfidf_long(tf, idf).select(
        "reviewText", F.col("bucket").cast("int"), F.col("tf").cast("double"), F.col("weight").cast("double")
    )


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the 20 words in the most training rows."""
    return features.top_terms_per_class(prepare.prepare_training(corpus(spark, data_dir)), k=20)


def review_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.review_length_by_class(corpus(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.reviewer_activity(corpus(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.rating_histogram(corpus(spark, data_dir))


def review_day_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.review_day_class_counts(corpus(spark, data_dir))


def monthly_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.monthly_product_ratings(corpus(spark, data_dir))


def helpfulness_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.helpfulness_by_class(corpus(spark, data_dir))


def texts_shared_by_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.texts_shared_by_reviewers(corpus(spark, data_dir))


def repeated_reviewer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.repeated_reviewer_product(corpus(spark, data_dir))


def approx_distinct_reviewers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.approx_distinct_reviewers(corpus(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_stats.approx_length_quantiles(corpus(spark, data_dir))


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in at least 0.5% of texts, with the number of texts that hold them."""
    return sketches.frequent_terms(corpus(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct texts with word-bigram Jaccard similarity of at least 0.8."""
    return near_duplicates.near_duplicate_pairs(corpus(spark, data_dir), threshold=0.8)


def publish_reviews_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record as one JSON message to a text folder (the topic's stand-in) and
    count the messages sent; returns the published values."""
    out = fresh_dir(spark, "published")
    obs = Observation("published")
    values = publish_values(corpus(spark, data_dir)).observe(obs, F.count(F.lit(1)).alias("sent"))
    values.write.mode("errorifexists").text(out)
    write_report(spark, out, {"messages_sent": obs.get.get("sent")})
    log.info("messages sent: %s", obs.get.get("sent"))
    return spark.read.text(out).select(F.col("value").cast("string"))
