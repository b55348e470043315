-- Every corpus record with the first training rule it breaks (null when it passes).
SELECT *,
       CASE WHEN reviewText IS NULL THEN 'null_text'
            WHEN overall IS NULL OR isnan(overall) THEN 'null_rating'
            WHEN overall < 1 OR overall > 5 THEN 'rating_out_of_range' END AS reason
FROM review_corpus
