"""Typed readers for the four tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.schemas import FEED_SCHEMA, PREDICTION_SCHEMA, REVIEW_SCHEMA, SEED_SCHEMA
from sentiflow.session import prepare_session
from sentiflow.sources.tables import CORPUS, FEED, PREDICTIONS, SEEDS, read_table


#: Session setting: partitions to deal text tables into after reading.  Unset, they stay as their files give them.
INPUT_PARTITIONS = "sentiflow.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a table into the number of partitions that the session asks for, if it asks for one.

    Useful where a table comes as one large row group, which otherwise is a single task for every pass.
    """
    wanted = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the schema's columns, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return spread(conform(read_table(spark, data_dir, CORPUS), REVIEW_SCHEMA))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return spread(conform(read_table(spark, data_dir, FEED), FEED_SCHEMA))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return conform(read_table(spark, data_dir, PREDICTIONS), PREDICTION_SCHEMA)


def seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return conform(read_table(spark, data_dir, SEEDS), SEED_SCHEMA)
