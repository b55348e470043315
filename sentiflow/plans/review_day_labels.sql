-- Per UTC review day: rows per training label and unlabelled rows.
WITH l AS (
  SELECT CAST(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS review_date,
         CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
              WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label
  FROM review_corpus)
SELECT review_date,
       count(*) FILTER (WHERE label = 0) AS negative, count(*) FILTER (WHERE label = 1) AS neutral, count(*) FILTER (WHERE label = 2) AS positive,
       count(*) FILTER (WHERE label IS NULL) AS unlabelled
FROM l
GROUP BY review_date
