-- Per product and Monday-started UTC week: scored rows, negative share and its change.
WITH w AS (
  SELECT product_id,
         CAST(date_trunc('week', CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS wk,
         count(*) AS n_scored,
         count(*) FILTER (WHERE predicted_sentiment = 0) AS n_negative
  FROM prediction_log
  WHERE product_id IS NOT NULL AND prediction_timestamp IS NOT NULL AND predicted_sentiment IN (0, 1, 2)
  GROUP BY 1, 2)
SELECT product_id, CAST(wk AS VARCHAR) AS week, n_scored, n_negative,
       n_negative / n_scored AS negative_share,
       n_negative / n_scored - lag(n_negative / n_scored) OVER (PARTITION BY product_id ORDER BY wk) AS share_change
FROM w
