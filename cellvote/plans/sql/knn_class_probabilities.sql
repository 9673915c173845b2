WITH @baseline, classes AS (
  SELECT DISTINCT label AS class FROM train
)
SELECT v.sample_id, CAST(c.class AS INTEGER) AS class,
       (SELECT count(*) FROM top3 t WHERE t.sample_id = v.sample_id AND t.train_label = c.class) / 3.0 AS probability
FROM votes v CROSS JOIN classes c
