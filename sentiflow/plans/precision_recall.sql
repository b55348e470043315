-- Per class: true and false positives, false negatives, precision, recall and F1.
WITH scored AS (
  SELECT predicted_sentiment AS p,
         CASE WHEN rating IS NULL OR isnan(rating) THEN NULL
              WHEN rating < 3 THEN 0 WHEN rating = 3 THEN 1 ELSE 2 END AS label
  FROM prediction_log),
s AS (SELECT * FROM scored WHERE label IS NOT NULL AND p IS NOT NULL),
c AS (
  SELECT k.label,
         (SELECT count(*) FROM s WHERE s.label = k.label AND s.p = k.label) AS tp,
         (SELECT count(*) FROM s WHERE s.p = k.label AND s.label <> k.label) AS fp,
         (SELECT count(*) FROM s WHERE s.label = k.label AND s.p <> k.label) AS fn
  FROM (VALUES (0), (1), (2)) AS k(label)),
pr AS (
  SELECT label, tp, fp, fn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c)
SELECT label, tp, fp, fn, precision, recall,
       CASE WHEN precision IS NOT NULL AND recall IS NOT NULL AND precision + recall > 0
            THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
