-- Rows per (UTC scoring day, predicted class value).
SELECT CAST(CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS date,
       predicted_sentiment,
       count(*) AS count
FROM prediction_log
GROUP BY 1, 2
