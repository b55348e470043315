"""sentiflow: review-sentiment analytics on Spark.

Reads review records from JSON lines, parquet or a message topic, labels them from their star
rating, splits them reproducibly, builds hashed TF-IDF features, trains and tunes a three-class
logistic regression with MLlib, scores reviews in batch or with Structured Streaming, and reports
predicted sentiment overall, per day and per product.  Every job is a DataFrame plan; nothing
collects row data to the driver.
"""

__version__ = "0.1.0"
