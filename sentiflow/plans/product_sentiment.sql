-- Per product: rows, class counts, negative share and mean rating.
SELECT product_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE predicted_sentiment = 0) AS n_negative,
       count(*) FILTER (WHERE predicted_sentiment = 1) AS n_neutral,
       count(*) FILTER (WHERE predicted_sentiment = 2) AS n_positive,
       count(*) FILTER (WHERE predicted_sentiment = 0) / count(*) AS negative_share,
       avg(rating) AS mean_rating
FROM prediction_log
GROUP BY product_id
