-- Stored predictions per predicted class value; null and unknown codes are their own groups.
SELECT predicted_sentiment, count(*) AS count
FROM prediction_log
GROUP BY predicted_sentiment
