-- Every corpus record with its nine fields, unchanged.
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM review_corpus
