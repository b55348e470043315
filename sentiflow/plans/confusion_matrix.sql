-- Rows per (rating-derived label, predicted class) pair that occurs.
SELECT CASE WHEN rating IS NULL OR isnan(rating) THEN NULL
            WHEN rating < 3 THEN 0 WHEN rating = 3 THEN 1 ELSE 2 END AS label,
       predicted_sentiment,
       count(*) AS n_rows
FROM prediction_log
GROUP BY 1, 2
