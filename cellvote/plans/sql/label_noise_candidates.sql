WITH @baseline, top5 AS (
  SELECT a.sample_id, a.label, b.label AS train_label,
         row_number() OVER (PARTITION BY a.sample_id ORDER BY round(@dist, 9), b.sample_id) AS r
  FROM train a JOIN train b ON b.sample_id <> a.sample_id
  QUALIFY r <= 5
)
SELECT sample_id, label, CAST(count(*) FILTER (WHERE train_label <> label) AS INTEGER) AS disagree
FROM top5 GROUP BY sample_id, label HAVING count(*) FILTER (WHERE train_label <> label) >= 4
