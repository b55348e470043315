"""Compare a Spark result with a DuckDB statement over the same tables, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("review_corpus", "review_feed", "prediction_log", "seed_reviews")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _spark_plain(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds, so no time zone enters the comparison."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return float(int(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    plain = _spark_plain(df)
    return plain.columns, [tuple(r) for r in plain.collect()]


def assert_same(df: DataFrame, sql: str, data_dir: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_norm = [tuple(norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm, "rows or their order differ"
    else:
        cs, cd = collections.Counter(s_norm), collections.Counter(d_norm)
        if cs != cd:
            only_s = list((cs - cd).elements())[:5]
            only_d = list((cd - cs).elements())[:5]
            raise AssertionError(f"{len(s_norm)} vs {len(d_norm)} rows; only in spark {only_s}; only in sql {only_d}")
    return len(s_norm)
