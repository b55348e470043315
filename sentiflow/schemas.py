"""Record schemas shared by the batch and streaming jobs."""

from pyspark.sql import types as T

# The nine fields of a review record, in corpus order.
REVIEW_FIELDS = [
    "reviewerID",
    "asin",
    "reviewerName",
    "helpful",
    "reviewText",
    "overall",
    "summary",
    "unixReviewTime",
    "reviewTime",
]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType(), True),
        T.StructField("asin", T.StringType(), True),
        T.StructField("reviewerName", T.StringType(), True),
        T.StructField("helpful", T.ArrayType(T.LongType(), True), True),
        T.StructField("reviewText", T.StringType(), True),
        T.StructField("overall", T.DoubleType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("unixReviewTime", T.LongType(), True),
        T.StructField("reviewTime", T.StringType(), True),
    ]
)

# Columns of a message topic as a stream source delivers them.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# A stored prediction document: the review's fields under their store names plus its class.
PREDICTION_FIELDS = [
    "reviewer_id",
    "product_id",
    "reviewer_name",
    "helpfulness_votes",
    "review_text",
    "rating",
    "review_summary",
    "predicted_sentiment",
    "prediction_timestamp",
]

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("reviewer_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("reviewer_name", T.StringType(), True),
        T.StructField("helpfulness_votes", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("review_text", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("review_summary", T.StringType(), True),
        T.StructField("predicted_sentiment", T.DoubleType(), True),
        T.StructField("prediction_timestamp", T.TimestampType(), True),
    ]
)

# Review field -> prediction store field, for the seven fields a prediction copies.
REVIEW_TO_PREDICTION = [
    ("reviewerID", "reviewer_id"),
    ("asin", "product_id"),
    ("reviewerName", "reviewer_name"),
    ("helpful", "helpfulness_votes"),
    ("reviewText", "review_text"),
    ("overall", "rating"),
    ("summary", "review_summary"),
]

SEED_SCHEMA = T.StructType(
    [
        T.StructField("reviewText", T.StringType(), False),
        T.StructField("overall", T.DoubleType(), False),
    ]
)
