"""Helpers shared by the text operators: row-wise Arrow functions and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sentiflow.session import setting
from sentiflow.sources.store import stored

#: Rows whose results are in a Python worker's memory at once.
RESULT_ROWS = 2000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quoted(name: str):
    """The column of that exact name, dots included."""
    return F.col(f"`{name}`")


def utf8(column: pa.Array) -> list[bytes | None]:
    """The bytes of a string column, valid UTF-8 or not."""
    return column.cast(pa.binary()).to_pylist()


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """These batches; after the last one, memory that Arrow holds for further ones goes back to the system.

    Python workers live on between tasks, and the idle ones would keep it from those at work.
    """
    try:
        yield from batches
    finally:
        pa.default_memory_pool().release_unused()


def with_result(df: DataFrame, name: str, kind: T.DataType, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Add column ``name``: the values that ``compute`` makes of the rows, one Arrow batch at a time.

    All other columns stay as they are; one already called ``name`` is replaced.
    """
    kept = [i for i, c in enumerate(df.columns) if c.lower() != name.lower()]
    names = [df.columns[i] for i in kept] + [name]
    schema = T.StructType([df.schema[i] for i in kept] + [T.StructField(name, kind)])
    arrow_kind = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, RESULT_ROWS) for b in batches for i in range(0, b.num_rows, RESULT_ROWS)):
            column = pa.array(compute(batch), type=arrow_kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), column], names=names)

    return df.mapInArrow(lambda batches: released(run(batches)), schema)


def arrow_batches_of(spark: SparkSession, rows: int):
    """Hand at most ``rows`` rows at a time to Python while jobs run inside; for rows that hold large arrays."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
