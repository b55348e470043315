-- Per product and UTC day: negative share, the share over the previous 7 calendar days, alert.
WITH d AS (
  SELECT product_id, CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS n_scored, count(*) FILTER (WHERE predicted_sentiment = 0) AS n_negative
  FROM prediction_log
  WHERE product_id IS NOT NULL AND prediction_timestamp IS NOT NULL AND predicted_sentiment IN (0, 1, 2)
  GROUP BY 1, 2),
w AS (
  SELECT *,
         sum(n_scored) OVER prior AS prior_scored,
         sum(n_negative) OVER prior AS prior_negative
  FROM d
  WINDOW prior AS (PARTITION BY product_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING
                   AND INTERVAL 1 DAYS PRECEDING))
SELECT product_id, CAST(day AS VARCHAR) AS date, n_scored, n_negative,
       n_negative / n_scored AS negative_share,
       CASE WHEN prior_scored > 0 THEN prior_negative / prior_scored END AS prior_negative_share,
       coalesce(n_negative / n_scored - CASE WHEN prior_scored > 0 THEN prior_negative / prior_scored END >= 0.2,
                false) AS alert
FROM w
