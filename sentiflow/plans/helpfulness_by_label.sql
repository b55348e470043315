-- Per training label: rows, voted rows, helpful and total votes, and the helpful share.
WITH v AS (
  SELECT CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
              WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
         helpful,
         coalesce(helpful IS NOT NULL AND len(helpful) = 2 AND helpful[1] IS NOT NULL
                  AND helpful[2] IS NOT NULL AND helpful[2] > 0, false) AS voted
  FROM review_corpus)
SELECT label, count(*) AS n_rows, count(*) FILTER (WHERE voted) AS n_voted,
       CAST(coalesce(sum(CASE WHEN voted THEN helpful[1] END), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(CASE WHEN voted THEN helpful[2] END), 0) AS BIGINT) AS total_votes,
       CASE WHEN coalesce(sum(CASE WHEN voted THEN helpful[2] END), 0) > 0
            THEN coalesce(sum(CASE WHEN voted THEN helpful[1] END), 0) / sum(CASE WHEN voted THEN helpful[2] END)
       END AS helpful_ratio
FROM v
GROUP BY label
