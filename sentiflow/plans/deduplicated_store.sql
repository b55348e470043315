-- One document per group of retried copies (equal in all columns but _id), the smallest id kept.
SELECT min(_id) AS _id, reviewer_id, product_id, reviewer_name, helpfulness_votes, review_text, rating,
       review_summary, predicted_sentiment, prediction_timestamp
FROM prediction_log
GROUP BY reviewer_id, product_id, reviewer_name, helpfulness_votes, review_text, rating,
         review_summary, predicted_sentiment, prediction_timestamp
