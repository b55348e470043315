-- Accuracy of stored predictions per UTC scoring day.
WITH labelled AS (
  SELECT CAST(CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS date,
         predicted_sentiment AS p,
         CASE WHEN rating IS NULL OR isnan(rating) THEN NULL
              WHEN rating < 3 THEN 0 WHEN rating = 3 THEN 1 ELSE 2 END AS label
  FROM prediction_log)
SELECT date,
       count(*) FILTER (WHERE label IS NOT NULL AND p IS NOT NULL) AS n_rows,
       count(*) FILTER (WHERE label IS NOT NULL AND p IS NOT NULL AND p = label) AS n_correct,
       CASE WHEN count(*) FILTER (WHERE label IS NOT NULL AND p IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE label IS NOT NULL AND p IS NOT NULL AND p = label)
                 / count(*) FILTER (WHERE label IS NOT NULL AND p IS NOT NULL) END AS accuracy
FROM labelled
GROUP BY date
