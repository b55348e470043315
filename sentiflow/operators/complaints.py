"""What sets a product's negative reviews apart: words found there more often than in those of other products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.features import filtered_words


def distinctive_words(reviews: DataFrame, k: int = 10, least_reviews: int = 2, product_col: str = "product_id",
                      text_col: str = "review_text") -> DataFrame:
    """Per product up to ``k`` words that a larger share of its reviews holds than of all others, the strongest first.

    ``reviews`` has a product and a text in every row.  The score is the log-likelihood ratio of the two shares.
    Each review counts a word once.  Words are counted per product before they meet their totals, so a frequent
    word or product is a few rows by then.  Returns product_id, rank, token, n_with, n_negative and score.
    """
    product = F.col(product_col)
    sizes = reviews.groupBy(product.alias("product_id")).agg(F.count(F.lit(1)).alias("n_negative"))
    words = filtered_words(reviews.select(product.alias("product_id"), text_col), text_col).select(
        "product_id", F.explode(F.array_distinct("filtered")).alias("token")
    )
    counts = words.where("token <> ''").groupBy("product_id", "token").agg(F.count(F.lit(1)).alias("n_with"))
    totals = counts.groupBy("token").agg(F.sum("n_with").alias("all_with"))
    reviews_in_all = reviews.agg(F.count(F.lit(1)).alias("n_all"))  # one row

    found = (
        counts.where(F.col("n_with") >= least_reviews).join(totals, "token").join(sizes, "product_id").join(F.broadcast(reviews_in_all))
        .withColumn("others_with", F.col("all_with") - F.col("n_with")).withColumn("others", F.col("n_all") - F.col("n_negative"))
    )
    # The shares compared crosswise, in whole numbers.
    more = (F.col("others") == 0) | (F.col("n_with") * F.col("others") > F.col("others_with") * F.col("n_negative"))
    without = F.col("n_all") - F.col("all_with")
    cells = [("n_with", "n_negative", F.col("all_with")), ("n_negative - n_with", "n_negative", without),
             ("others_with", "others", F.col("all_with")), ("others - others_with", "others", without)]
    score = F.lit(0.0)
    for seen, side, column in cells:
        expected = F.expr(side) * column / F.col("n_all")
        score = score + F.when(F.expr(seen) > 0, F.expr(seen) * F.log(F.expr(seen) / expected)).otherwise(0.0)
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "token")
    ranked = found.where(more).withColumn("score", 2 * score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("product_id", "rank", "token", "n_with", "n_negative", "score")
