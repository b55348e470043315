"""End-to-end jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables ``review_corpus``, ``review_feed``, ``prediction_log`` and
``seed_reviews`` as ``<name>.parquet``.  Jobs that write (splits, stores, models, stream
checkpoints) put their output under the session's checkpoint folder and return what they wrote,
read back.
"""
