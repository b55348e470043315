-- Per corpus column: rows, nulls, and empty or whitespace-only strings.
SELECT 'reviewerID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reviewerID IS NULL) AS n_null, count(*) FILTER (WHERE regexp_full_match(reviewerID, '[ \t\n\r\f\x0B]*')) AS n_blank FROM review_corpus
UNION ALL
SELECT 'asin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE asin IS NULL) AS n_null, count(*) FILTER (WHERE regexp_full_match(asin, '[ \t\n\r\f\x0B]*')) AS n_blank FROM review_corpus
UNION ALL
SELECT 'reviewerName' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reviewerName IS NULL) AS n_null, count(*) FILTER (WHERE regexp_full_match(reviewerName, '[ \t\n\r\f\x0B]*')) AS n_blank FROM review_corpus
UNION ALL
SELECT 'helpful' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE helpful IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_blank FROM review_corpus
UNION ALL
SELECT 'reviewText' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reviewText IS NULL) AS n_null, count(*) FILTER (WHERE regexp_full_match(reviewText, '[ \t\n\r\f\x0B]*')) AS n_blank FROM review_corpus
UNION ALL
SELECT 'overall' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE overall IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_blank FROM review_corpus
UNION ALL
SELECT 'summary' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE summary IS NULL) AS n_null, count(*) FILTER (WHERE regexp_full_match(summary, '[ \t\n\r\f\x0B]*')) AS n_blank FROM review_corpus
UNION ALL
SELECT 'unixReviewTime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE unixReviewTime IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_blank FROM review_corpus
UNION ALL
SELECT 'reviewTime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reviewTime IS NULL) AS n_null, count(*) FILTER (WHERE regexp_full_match(reviewTime, '[ \t\n\r\f\x0B]*')) AS n_blank FROM review_corpus
