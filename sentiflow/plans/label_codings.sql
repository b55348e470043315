-- Per distinct rating: rows, training label, the alternative stream coding and the class name.
WITH r AS (SELECT overall, count(*) AS n_rows FROM review_corpus GROUP BY overall),
l AS (SELECT overall, n_rows,
             CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
                  WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
             CASE WHEN overall > 3 THEN 1.0 WHEN overall < 3 THEN 0.0 ELSE 2.0 END AS stream_label
      FROM r)
SELECT overall, n_rows, label, CAST(stream_label AS DOUBLE) AS stream_label,
       CASE label WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END AS label_name
FROM l
