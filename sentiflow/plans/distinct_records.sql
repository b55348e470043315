-- One row per distinct corpus record (nulls equal, text exact) with its number of copies.
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime,
       count(*) AS n_copies
FROM review_corpus
GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
