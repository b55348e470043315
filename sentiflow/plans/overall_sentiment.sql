-- Class counts in ascending class order, the null row first.
SELECT predicted_sentiment, count(*) AS count
FROM prediction_log
GROUP BY predicted_sentiment
ORDER BY predicted_sentiment ASC NULLS FIRST
