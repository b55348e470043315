-- The ten products with the highest negative share among those with at least 20 scored rows.
WITH per AS (
  SELECT product_id, count(*) AS n_scored, count(*) FILTER (WHERE predicted_sentiment = 0) / count(*) AS negative_share
  FROM prediction_log
  WHERE product_id IS NOT NULL AND predicted_sentiment IN (0, 1, 2)
  GROUP BY product_id
  HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY negative_share DESC, n_scored DESC, product_id ASC) AS INTEGER) AS rank,
       product_id, n_scored, negative_share
FROM per
ORDER BY negative_share DESC, n_scored DESC, product_id ASC
LIMIT 10
