-- Per product: reviews at each star 1 to 5, other ratings, missing ratings and the mean rating.
SELECT asin,
       count(*) FILTER (WHERE overall = 1.0) AS n_1, count(*) FILTER (WHERE overall = 2.0) AS n_2, count(*) FILTER (WHERE overall = 3.0) AS n_3,
       count(*) FILTER (WHERE overall = 4.0) AS n_4, count(*) FILTER (WHERE overall = 5.0) AS n_5,
       count(*) FILTER (WHERE overall IS NOT NULL AND overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS n_other,
       count(*) FILTER (WHERE overall IS NULL) AS n_null,
       avg(overall) AS mean_rating
FROM review_corpus
GROUP BY asin
