-- Every stored prediction document, unchanged.
SELECT _id, reviewer_id, product_id, reviewer_name, helpfulness_votes, review_text, rating,
       review_summary, predicted_sentiment, prediction_timestamp
FROM prediction_log
