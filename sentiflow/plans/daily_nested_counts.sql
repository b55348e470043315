-- Per UTC scoring day: its (class, count) pairs as a list ordered by class, the null class first.
WITH c AS (
  SELECT CAST(CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS date,
         predicted_sentiment AS sentiment, count(*) AS count
  FROM prediction_log
  GROUP BY 1, 2)
SELECT date, list(struct_pack(sentiment := sentiment, count := count) ORDER BY sentiment ASC NULLS FIRST) AS sentiments
FROM c
GROUP BY date
