-- Text, rating and three-class label of every corpus record with both text and label.
SELECT reviewText, overall, label
FROM (SELECT reviewText, overall,
             CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
                  WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label
      FROM review_corpus)
WHERE reviewText IS NOT NULL AND label IS NOT NULL
