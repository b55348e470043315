"""Training-row preparation, record validation, de-duplication and null profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions.labels import class_name, stream_label, training_label
from sentiflow.functions.text import is_blank
from sentiflow.schemas import REVIEW_FIELDS


def prepare_training(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep text and rating, derive the label and drop rows lacking text or label.

    Empty and whitespace-only texts stay.  ``keep`` lists extra columns to carry along.
    """
    cols = [*(keep or []), "reviewText", "overall"]
    return (
        df.select(*cols)
        .withColumn("label", training_label("overall"))
        .where(F.col("reviewText").isNotNull() & F.col("label").isNotNull())
    )


def label_codings(df: DataFrame) -> DataFrame:
    """Per distinct rating: its row count, training label, the stream coding and the class name."""
    return (
        df.groupBy("overall")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "overall",
            "n_rows",
            training_label("overall").alias("label"),
            stream_label("overall").alias("stream_label"),
            class_name(training_label("overall")).alias("label_name"),
        )
    )


def validation_reason(rating: str = "overall", text: str = "reviewText") -> F.Column:
    """The first training rule a record breaks, or null."""
    r = F.col(rating)
    return (
        F.when(F.col(text).isNull(), F.lit("null_text"))
        .when(r.isNull() | F.isnan(r), F.lit("null_rating"))
        .when((r < 1) | (r > 5), F.lit("rating_out_of_range"))
        .otherwise(F.lit(None).cast("string"))
    )


def validate_records(df: DataFrame) -> DataFrame:
    """Every record with ``reason``: null when it passes, else the first rule it breaks."""
    return df.select(*REVIEW_FIELDS, validation_reason().alias("reason"))


def dedupe_records(df: DataFrame, columns: list[str] | None = None, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct record (nulls equal, text exact) with its number of copies.

    A hash aggregate with map-side combine: a hot record collapses before the shuffle.
    """
    cols = columns or REVIEW_FIELDS
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, nulls, and (for strings) empty or whitespace-only values.

    One aggregation pass computes every count; the single result row is unpivoted to one row
    per column.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for field in df.schema.fields:
        aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"{field.name}__null"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(F.col(field.name))).alias(f"{field.name}__blank"))
    wide = df.agg(*aggs)
    entries = []
    for field in df.schema.fields:
        blank = (
            F.col(f"`{field.name}__blank`")
            if isinstance(field.dataType, T.StringType)
            else F.lit(None).cast("bigint")
        )
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("__n").alias("n_rows"),
                F.col(f"`{field.name}__null`").alias("n_null"),
                blank.alias("n_blank"),
            )
        )
    return wide.select(F.inline(F.array(*entries)))
