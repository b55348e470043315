-- Per product and UTC review month: reviews and mean rating, with running totals up to the month.
WITH m AS (
  SELECT asin, strftime(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC', '%Y-%m') AS month,
         count(*) AS reviews, count(overall) AS n_rated, sum(overall) AS s
  FROM review_corpus
  WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
  GROUP BY 1, 2)
SELECT asin, month, reviews, n_rated,
       CASE WHEN n_rated > 0 THEN s / n_rated END AS mean_rating,
       CAST(sum(reviews) OVER w AS BIGINT) AS running_reviews,
       CAST(sum(n_rated) OVER w AS BIGINT) AS running_rated,
       CASE WHEN sum(n_rated) OVER w > 0 THEN sum(s) OVER w / sum(n_rated) OVER w END AS running_mean_rating
FROM m
WINDOW w AS (PARTITION BY asin ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
