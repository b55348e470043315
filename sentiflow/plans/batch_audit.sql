-- Per micro-batch (rows sharing a scoring time): rows, rows repeated by a retry, a sample reviewer.
WITH per_batch AS (
  SELECT prediction_timestamp, count(*) AS n_rows, min(reviewer_id) AS sample_reviewer_id
  FROM prediction_log GROUP BY prediction_timestamp),
distinct_rows AS (
  SELECT prediction_timestamp, count(*) AS n_distinct
  FROM (SELECT DISTINCT reviewer_id, product_id, reviewer_name, helpfulness_votes, review_text, rating,
                        review_summary, predicted_sentiment, prediction_timestamp FROM prediction_log)
  GROUP BY prediction_timestamp)
SELECT b.prediction_timestamp, b.n_rows, b.n_rows - d.n_distinct AS n_repeated, b.sample_reviewer_id
FROM per_batch b JOIN distinct_rows d ON b.prediction_timestamp IS NOT DISTINCT FROM d.prediction_timestamp
