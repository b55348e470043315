-- Per product: scored rows whose predicted class differs from the rating-derived label.
WITH s AS (
  SELECT product_id, predicted_sentiment AS p,
         CASE WHEN rating IS NULL OR isnan(rating) THEN NULL
              WHEN rating < 3 THEN 0 WHEN rating = 3 THEN 1 ELSE 2 END AS label
  FROM prediction_log)
SELECT product_id,
       count(*) AS n_scored,
       count(*) FILTER (WHERE p <> label) AS n_disagree,
       count(*) FILTER (WHERE p < label) AS n_text_worse,
       count(*) FILTER (WHERE p > label) AS n_text_better,
       count(*) FILTER (WHERE p <> label) / count(*) AS disagree_share
FROM s
WHERE label IS NOT NULL AND p IN (0, 1, 2)
GROUP BY product_id
