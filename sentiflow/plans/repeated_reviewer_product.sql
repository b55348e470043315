-- (reviewer, product) pairs with at least two distinct texts, with their UTC day range.
SELECT reviewerID, asin, count(*) AS n_rows, count(DISTINCT reviewText) AS n_texts,
       CAST(min(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS first_day,
       CAST(max(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS last_day
FROM review_corpus
WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
GROUP BY reviewerID, asin
HAVING count(DISTINCT reviewText) >= 2
