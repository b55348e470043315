-- Non-blank texts posted by two or more distinct reviewers.
SELECT reviewText, count(DISTINCT reviewerID) AS n_reviewers, count(DISTINCT asin) AS n_products,
       count(*) AS n_rows
FROM review_corpus
WHERE reviewText IS NOT NULL AND NOT regexp_full_match(reviewText, '[ \t\n\r\f\x0B]*')
GROUP BY reviewText
HAVING count(DISTINCT reviewerID) >= 2
