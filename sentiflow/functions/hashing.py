"""Content hashes for reproducible assignment of rows to splits and folds.

A row's bucket is a pure function of its field values and a seed, so it survives reruns,
repartitioning, reordering and changes to other rows, and equal rows always share a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_bucket(columns: Sequence[str], seed: int, buckets: int) -> Column:
    """``pmod(xxhash64(seed, field...), buckets)``: a stable bucket in [0, buckets).

    Each field is wrapped with a null flag so that a null in one field and a value in the
    next hash differently from the reverse.
    """
    parts = [F.lit(seed).cast("bigint")]
    for name in columns:
        c = F.col(name)
        parts.append(F.struct(c.isNull().alias("n"), c.alias("v")))
    return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
