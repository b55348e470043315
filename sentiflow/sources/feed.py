"""The review topic as a stream: a message broker when its connector is present, else files.

Both give the same columns (key, value, topic, partition, offset, timestamp, timestampType),
so every downstream job is the same.  The file stand-in is a folder or file of parquet holding
those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow.schemas import FEED_SCHEMA
from sentiflow.sources.tables import stream_parquet


def broker_stream(spark: SparkSession, servers: str, topic: str = "reviews", starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                  **options: str) -> DataFrame:
    """Subscribe to ``topic`` with Spark's broker source; lost offsets do not fail the query."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's stand-in: parquet files with the broker source's columns, read in file order."""
    return stream_parquet(spark, path, FEED_SCHEMA, max_files_per_trigger)


def publish_to_broker(values: DataFrame, servers: str, topic: str = "reviews") -> None:
    """Write a ``value`` column as unkeyed messages with Spark's broker sink."""
    values.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()
