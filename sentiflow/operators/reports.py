"""Reports over the prediction store: class counts, daily views, shares, products and batches.

Each report is one hash aggregate with partial (map-side) aggregation, so a hot product or a
large micro-batch collapses to one partial row per task before the shuffle.  Days are UTC and
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.labels import CLASS_NAMES, class_name
from sentiflow.functions.time import unix_date_of_timestamp, utc_day_of_timestamp
from sentiflow.schemas import PREDICTION_FIELDS

PRED = "predicted_sentiment"
TS = "prediction_timestamp"


def class_counts(df: DataFrame, pred_col: str = PRED) -> DataFrame:
    """Rows per predicted class value; null and unknown codes are their own groups."""
    return df.groupBy(F.col(pred_col).alias("predicted_sentiment")).agg(F.count(F.lit(1)).alias("count"))


def overall_sentiment(df: DataFrame, pred_col: str = PRED) -> DataFrame:
    """Class counts in ascending class order, null first."""
    return class_counts(df, pred_col).orderBy(F.col("predicted_sentiment").asc_nulls_first())


def sentiment_share(df: DataFrame, pred_col: str = PRED) -> DataFrame:
    """Per class value: its name, count and share of all rows.

    The share divides by a sum over the handful of aggregated class rows, not over the input.
    """
    counts = class_counts(df, pred_col)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "predicted_sentiment",
        class_name("predicted_sentiment").alias("name"),
        "count",
        (F.col("count") / total).cast("double").alias("share"),
    )


def daily_class_counts(df: DataFrame, ts_col: str = TS, pred_col: str = PRED) -> DataFrame:
    """Long form: rows per (UTC scoring day, class value)."""
    return df.groupBy(utc_day_of_timestamp(ts_col).alias("date"), F.col(pred_col).alias("predicted_sentiment")).agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_nested_counts(df: DataFrame, ts_col: str = TS, pred_col: str = PRED) -> DataFrame:
    """Per day, its class counts nested as ``array<struct<sentiment, count>>``.

    The inner list holds one element per class value present that day, so it is small; it is
    sorted by class (null first) so that equal inputs give equal arrays.
    """
    long = daily_class_counts(df, ts_col, pred_col)
    pairs = F.collect_list(F.struct(F.col("predicted_sentiment").alias("sentiment"), F.col("count").alias("count")))
    return long.groupBy("date").agg(F.sort_array(pairs).alias("sentiments"))


def daily_sentiment(df: DataFrame, ts_col: str = TS, pred_col: str = PRED) -> DataFrame:
    """Per UTC day: negative, neutral and positive counts (0 when absent), ordered by day.

    Conditional counts in one aggregate; unknown and null classes count nowhere but still make
    their day appear.
    """
    p = F.col(pred_col)
    return (
        df.groupBy(utc_day_of_timestamp(ts_col).alias("date"))
        .agg(F.count_if(p == 0).alias("negative"), F.count_if(p == 1).alias("neutral"), F.count_if(p == 2).alias("positive"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def nested_to_daily(nested: DataFrame) -> DataFrame:
    """Pivot the nested daily form into negative/neutral/positive by filtering and summing arrays."""

    def total(code: int) -> F.Column:
        matching = F.filter("sentiments", lambda s: s["sentiment"] == code)
        return F.aggregate(F.transform(matching, lambda s: s["count"]), F.lit(0).cast("bigint"), lambda a, x: a + x)

    return nested.select("date", total(0).alias("negative"), total(1).alias("neutral"), total(2).alias("positive"))


def rolling_sentiment(df: DataFrame, days: int = 7, ts_col: str = TS, pred_col: str = PRED) -> DataFrame:
    """Trailing-window counts per scoring day over calendar days d-(days-1) .. d.

    Daily partial counts are fanned out to the ``days`` days whose windows contain them and
    summed again: two small aggregates, no global window and no single-task sort.
    """
    p = F.col(pred_col)
    base = df.where(F.col(ts_col).isNotNull())
    daily = base.groupBy(unix_date_of_timestamp(ts_col).alias("day")).agg(
        F.count_if(p.isin(0, 1, 2)).alias("scored"),
        F.count_if(p == 0).alias("neg"),
        F.count_if(p == 2).alias("pos"),
    )
    spread = daily.select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "scored", "neg", "pos"
    ).withColumn("day", F.col("day") + F.col("k"))
    window = spread.groupBy("day").agg(
        F.sum("scored").alias("n_scored_7d"), F.sum("neg").alias("n_negative_7d"), F.sum("pos").alias("n_positive_7d")
    )
    present = daily.select("day")
    return present.join(window, "day").select(
        F.date_from_unix_date("day").cast("string").alias("date"),
        F.col("n_scored_7d").cast("bigint"),
        F.col("n_negative_7d").cast("bigint"),
        F.col("n_positive_7d").cast("bigint"),
        F.when(F.col("n_scored_7d") > 0, F.col("n_positive_7d") / F.col("n_scored_7d")).cast("double").alias(
            "positive_share_7d"
        ),
    )


def product_sentiment(df: DataFrame, product_col: str = "product_id", pred_col: str = PRED,
                      rating_col: str = "rating") -> DataFrame:
    """Per product: rows, class counts, negative share and mean rating."""
    p = F.col(pred_col)
    return (
        df.groupBy(product_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(p == 0).alias("n_negative"),
            F.count_if(p == 1).alias("n_neutral"),
            F.count_if(p == 2).alias("n_positive"),
            F.avg(rating_col).alias("mean_rating"),
        )
        .withColumn("negative_share", (F.col("n_negative") / F.col("n_rows")).cast("double"))
        .select(product_col, "n_rows", "n_negative", "n_neutral", "n_positive", "negative_share", "mean_rating")
    )


def top_negative_products(df: DataFrame, k: int = 10, min_scored: int = 20, product_col: str = "product_id",
                          pred_col: str = PRED) -> DataFrame:
    """The k products with the highest negative share among those with at least ``min_scored``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on the driver side of
    the last stage (TakeOrderedAndProject), so no task sorts all products.
    """
    p = F.col(pred_col)
    scored = df.where(F.col(product_col).isNotNull() & p.isin(0, 1, 2))
    per = scored.groupBy(product_col).agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(p == 0).alias("n_neg"))
    per = per.where(F.col("n_scored") >= min_scored).withColumn(
        "negative_share", (F.col("n_neg") / F.col("n_scored")).cast("double")
    )
    order = [F.col("negative_share").desc(), F.col("n_scored").desc(), F.col(product_col).asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), product_col, "n_scored", "negative_share"
    )


def batch_audit(df: DataFrame, ts_col: str = TS) -> DataFrame:
    """Per micro-batch (rows sharing a scoring time): rows, rows written twice, a sample reviewer.

    Copies are counted by grouping on every column but ``_id`` first (nulls equal), then per
    batch; both levels aggregate map-side.  Digests stand for the review texts in the shuffle.
    """
    content = df.withColumn("review_text", F.sha2("review_text", 256))
    per_content = content.groupBy(*PREDICTION_FIELDS).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_content.groupBy(ts_col)
        .agg(
            F.sum("__copies").alias("n_rows"),
            F.count(F.lit(1)).alias("__distinct"),
            F.min("reviewer_id").alias("sample_reviewer_id"),
        )
        .select(
            ts_col,
            F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("__distinct")).cast("bigint").alias("n_repeated"),
            "sample_reviewer_id",
        )
    )


def dedupe_predictions(df: DataFrame) -> DataFrame:
    """One document per group of copies (equal in all columns but ``_id``), keeping the smallest id."""
    return df.groupBy(*PREDICTION_FIELDS).agg(F.min("_id").alias("_id")).select("_id", *PREDICTION_FIELDS)


def rating_disagreement(df: DataFrame, product_col: str = "product_id", pred_col: str = PRED,
                        rating_col: str = "rating", min_scored: int = 1) -> DataFrame:
    """Per product: scored rows, rows whose predicted class differs from the rating's label, and
    that share, split into text rated worse or better than the stars.

    Scored rows have a rating-derived label and a class in {0, 1, 2}.  A product whose text
    reads far worse than its stars is a candidate for inflated ratings, and the reverse for
    harsh raters.
    """
    from sentiflow.functions.labels import training_label

    label = training_label(rating_col)
    p = F.col(pred_col)
    scored = df.where(label.isNotNull() & p.isin(0, 1, 2))
    return (
        scored.groupBy(product_col)
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(p != label).alias("n_disagree"),
            F.count_if(p < label).alias("n_text_worse"),
            F.count_if(p > label).alias("n_text_better"),
        )
        .where(F.col("n_scored") >= min_scored)
        .withColumn("disagree_share", (F.col("n_disagree") / F.col("n_scored")).cast("double"))
    )


def weekly_product_sentiment(df: DataFrame, product_col: str = "product_id", pred_col: str = PRED,
                             ts_col: str = TS) -> DataFrame:
    """Per product and UTC week (starting Monday): scored rows, negative share, and the change
    from the product's previous week with scored rows.

    The lag runs over the weekly aggregate, one small partition per product.
    """
    p = F.col(pred_col)
    base = df.where(F.col(product_col).isNotNull() & F.col(ts_col).isNotNull() & p.isin(0, 1, 2))
    week = F.date_trunc("week", F.to_timestamp(utc_day_of_timestamp(ts_col))).cast("date").cast("string")
    weekly = base.groupBy(product_col, week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(p == 0).alias("n_negative")
    ).withColumn("negative_share", (F.col("n_negative") / F.col("n_scored")).cast("double"))
    w = Window.partitionBy(product_col).orderBy("week")
    return weekly.withColumn("share_change", F.col("negative_share") - F.lag("negative_share").over(w))


def product_daily_negative_alerts(df: DataFrame, lookback_days: int = 7, jump: float = 0.2,
                                  product_col: str = "product_id", pred_col: str = PRED,
                                  ts_col: str = TS) -> DataFrame:
    """Per product and UTC day: the negative share of scored predictions, the product's share over
    the previous ``lookback_days`` calendar days, and an alert when the day exceeds it by ``jump``.

    The window runs over the product-day aggregate (one small partition per product).
    """
    p = F.col(pred_col)
    base = df.where(F.col(product_col).isNotNull() & F.col(ts_col).isNotNull() & p.isin(0, 1, 2))
    daily = base.groupBy(product_col, unix_date_of_timestamp(ts_col).alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(p == 0).alias("n_negative")
    )
    w = Window.partitionBy(product_col).orderBy("day").rangeBetween(-lookback_days, -1)
    prior_scored, prior_negative = F.sum("n_scored").over(w), F.sum("n_negative").over(w)
    share = (F.col("n_negative") / F.col("n_scored")).cast("double")
    prior_share = F.when(prior_scored > 0, prior_negative / prior_scored).cast("double")
    return daily.select(
        product_col,
        F.date_from_unix_date("day").cast("string").alias("date"),
        "n_scored",
        "n_negative",
        share.alias("negative_share"),
        prior_share.alias("prior_negative_share"),
        F.coalesce(share - prior_share >= F.lit(jump), F.lit(False)).alias("alert"),
    )


def dashboard_figures(df: DataFrame) -> DataFrame:
    """The figures of the live and the daily dashboard as rows: report, date, predicted_sentiment, count.

    ``overall`` has a row for each class value that occurs.  ``daily`` has one for each of the three classes and
    every scoring day, also where the count is 0; documents without a scoring time form a day of their own.
    Both come from one count per day and class.
    """
    counts = daily_class_counts(df)
    overall = counts.groupBy("predicted_sentiment").agg(F.sum("count").alias("count"))
    classes = F.explode(F.array(*(F.lit(float(c)) for c in sorted(CLASS_NAMES)))).alias("class")
    of_class = F.coalesce(F.sum(F.when(F.col("predicted_sentiment") == F.col("class"), F.col("count"))), F.lit(0))
    daily = counts.select("*", classes).groupBy("date", "class").agg(of_class.alias("count"))
    return overall.select(F.lit("overall").alias("report"), F.lit(None).cast("string").alias("date"), "predicted_sentiment", "count").union(
        daily.select(F.lit("daily"), "date", "class", "count")
    )


def latest_reviews(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` reviews scored last, with all their columns; rows that differ only in ``_id`` are one, under the smallest.

    Lists can be merged: the latest reviews of two lists are those of all rows behind them, in any order.
    """
    reviews = df.groupBy(*PREDICTION_FIELDS).agg(F.min("_id").alias("_id"))
    return reviews.orderBy(F.col(TS).desc_nulls_last(), "_id").limit(n)
