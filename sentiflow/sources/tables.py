"""Named tables in a data folder, read in batch or as a file stream.

A table ``name`` lives at ``<data_dir>/<name>.parquet``, either one parquet file or a folder of
part files.  Streams over a single file use its folder with a file-name filter, since a file
stream source needs a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sentiflow.session import is_directory

CORPUS = "review_corpus"
FEED = "review_feed"
PREDICTIONS = "prediction_log"
SEEDS = "seed_reviews"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet file or folder of files as a stream, one or more files per micro-batch."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder or ".")


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), schema, max_files_per_trigger)
