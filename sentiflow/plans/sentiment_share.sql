-- Per class value: its display name, count and share of all stored predictions.
SELECT predicted_sentiment,
       CASE predicted_sentiment WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END AS name,
       count(*) AS count,
       count(*) / (SELECT count(*) FROM prediction_log) AS share
FROM prediction_log
GROUP BY predicted_sentiment
