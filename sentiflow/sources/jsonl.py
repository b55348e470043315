"""JSON-lines files: the corpus and split format.

Reads always take an explicit schema, so there is no inference scan and types never drift.  Jobs write them as
versions of a table, with ``store.write_version``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sentiflow.schemas import REVIEW_SCHEMA


def read_jsonl(spark: SparkSession, path: str, schema: StructType = REVIEW_SCHEMA) -> DataFrame:
    """Read a JSON-lines file or folder with a declared schema (never inferred)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
