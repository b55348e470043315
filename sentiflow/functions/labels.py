"""Rating -> class label codings and class names.

One coding is used throughout: 0 negative, 1 neutral, 2 positive.  An alternative stream coding
(1 positive, 2 neutral, with a null rating falling into 2) is kept as ``stream_label`` for models
trained with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2

# Class code -> display name, as the dashboards show them.
CLASS_NAMES = {NEGATIVE: "Negative", NEUTRAL: "Neutral", POSITIVE: "Positive"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def training_label(rating: str | Column = "overall") -> Column:
    """0 when rating < 3, 1 when = 3, 2 when > 3; null for a null or NaN rating."""
    r = _col(rating)
    return (
        F.when(r.isNull() | F.isnan(r), F.lit(None).cast("int"))
        .when(r < 3, F.lit(NEGATIVE))
        .when(r == 3, F.lit(NEUTRAL))
        .otherwise(F.lit(POSITIVE))
        .cast("int")
    )


def stream_label(rating: str | Column = "overall") -> Column:
    """The alternative stream coding: 1.0 above 3, 0.0 below 3, otherwise 2.0 (null included)."""
    r = _col(rating)
    return F.when(r > 3.0, F.lit(1.0)).when(r < 3.0, F.lit(0.0)).otherwise(F.lit(2.0))


def class_name(code: str | Column) -> Column:
    """'Negative', 'Neutral' or 'Positive' for codes 0, 1, 2; null for anything else."""
    c = _col(code)
    return (
        F.when(c == NEGATIVE, F.lit(CLASS_NAMES[NEGATIVE]))
        .when(c == NEUTRAL, F.lit(CLASS_NAMES[NEUTRAL]))
        .when(c == POSITIVE, F.lit(CLASS_NAMES[POSITIVE]))
        .otherwise(F.lit(None).cast("string"))
    )
