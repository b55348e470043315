-- Per UTC scoring day: rows predicted negative, neutral and positive, ordered by day.
SELECT CAST(CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS date,
       count(*) FILTER (WHERE predicted_sentiment = 0) AS negative,
       count(*) FILTER (WHERE predicted_sentiment = 1) AS neutral,
       count(*) FILTER (WHERE predicted_sentiment = 2) AS positive
FROM prediction_log
GROUP BY 1
ORDER BY date ASC NULLS FIRST
