"""Train / held-out splits and cross-validation folds.

``hash_split`` is the default: a row's part is a pure function of its fields and the seed.
``random_split`` keeps Spark's seeded random assignment, which is not stable across
partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.hashing import content_bucket
from sentiflow.schemas import REVIEW_FIELDS

DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)
SPLIT_NAMES = ("train", "test1", "test2")
VALIDATION_NAMES = ("train", "validation", "test")


def _bounds(weights: Sequence[float], resolution: int) -> list[int]:
    total = float(sum(weights))
    acc, out = 0.0, []
    for w in weights[:-1]:
        acc += w / total
        out.append(int(round(acc * resolution)))
    return out


def hash_split(df: DataFrame, names: Sequence[str] = SPLIT_NAMES, weights: Sequence[float] = DEFAULT_WEIGHTS,
               seed: int = 42, columns: Sequence[str] = REVIEW_FIELDS, out: str = "split") -> DataFrame:
    """Add ``out`` naming each row's part, from a content hash of ``columns`` and ``seed``.

    Narrow: no shuffle, no second pass; equal rows share a part.
    """
    resolution = 10_000
    bucket = content_bucket(columns, seed, resolution)
    bounds = _bounds(weights, resolution)
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(bucket < bound, F.lit(name)) if expr is None else expr.when(bucket < bound, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return df.withColumn(out, expr)


def random_split_column(df: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 42,
                        out: str = "part") -> DataFrame:
    """One pass of seeded uniform draws, assigning part 0, 1, ... by cumulative weight.

    The same sampling ``DataFrame.randomSplit`` does, but every row is drawn once, so the
    parts are disjoint and complete by construction.
    """
    total = float(sum(weights))
    u = F.rand(seed)
    acc = 0.0
    expr = None
    for i, w in enumerate(weights[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(i)) if expr is None else expr.when(u < acc, F.lit(i))
    last = F.lit(len(weights) - 1)
    expr = expr.otherwise(last) if expr is not None else last
    return df.withColumn(out, expr.cast("int"))


def random_split(df: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 42) -> list[DataFrame]:
    """Spark's ``randomSplit``: approximate, seeded, not stable across partitionings."""
    return df.randomSplit(list(weights), seed)


def assign_folds(df: DataFrame, num_folds: int = 3, seed: int = 7, columns: Sequence[str] = REVIEW_FIELDS,
                 out: str = "fold") -> DataFrame:
    """A cross-validation fold in [0, num_folds) from a content hash, so tuning repeats."""
    return df.withColumn(out, content_bucket(columns, seed, num_folds))
