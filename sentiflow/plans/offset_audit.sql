-- Per topic partition: messages, offset range, gaps, late messages and the largest lateness.
WITH r AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM review_feed),
l AS (
  SELECT *, CASE WHEN "timestamp" < prior THEN (epoch_us(prior) - epoch_us("timestamp")) / 1000000.0 END AS late_by
  FROM r)
SELECT "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_gaps,
       count(late_by) AS n_late,
       CAST(coalesce(max(late_by), 0.0) AS DOUBLE) AS max_late_seconds
FROM l
GROUP BY "partition"
