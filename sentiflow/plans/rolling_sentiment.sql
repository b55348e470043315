-- Trailing seven-calendar-day counts and positive share for each scoring day.
WITH daily AS (
  SELECT CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE predicted_sentiment IN (0, 1, 2)) AS scored,
         count(*) FILTER (WHERE predicted_sentiment = 0) AS neg,
         count(*) FILTER (WHERE predicted_sentiment = 2) AS pos
  FROM prediction_log
  WHERE prediction_timestamp IS NOT NULL
  GROUP BY 1),
w AS (
  SELECT d.day,
         (SELECT sum(scored) FROM daily x WHERE x.day BETWEEN d.day - 6 AND d.day) AS n_scored_7d,
         (SELECT sum(neg) FROM daily x WHERE x.day BETWEEN d.day - 6 AND d.day) AS n_negative_7d,
         (SELECT sum(pos) FROM daily x WHERE x.day BETWEEN d.day - 6 AND d.day) AS n_positive_7d
  FROM daily d)
SELECT CAST(day AS VARCHAR) AS date,
       CAST(n_scored_7d AS BIGINT) AS n_scored_7d,
       CAST(n_negative_7d AS BIGINT) AS n_negative_7d,
       CAST(n_positive_7d AS BIGINT) AS n_positive_7d,
       CASE WHEN n_scored_7d > 0 THEN n_positive_7d / n_scored_7d END AS positive_share_7d
FROM w
