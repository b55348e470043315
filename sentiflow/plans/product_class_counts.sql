-- Per product: stored predictions and how many are negative, neutral and positive.
SELECT product_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE predicted_sentiment = 0) AS n_negative,
       count(*) FILTER (WHERE predicted_sentiment = 1) AS n_neutral,
       count(*) FILTER (WHERE predicted_sentiment = 2) AS n_positive
FROM prediction_log
GROUP BY product_id
