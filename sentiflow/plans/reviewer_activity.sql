-- Per reviewer: reviews, distinct products, mean rating, first and last UTC review day.
SELECT reviewerID,
       count(*) AS n_reviews,
       count(DISTINCT asin) AS n_products,
       avg(overall) AS mean_rating,
       CAST(min(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS first_day,
       CAST(max(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS last_day
FROM review_corpus
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
