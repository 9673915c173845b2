WITH s AS (
  SELECT run_id, k, fold, score, count_if(label = 4) AS pos, count_if(label <> 4) AS neg
  FROM scored_cases WHERE score IS NOT NULL GROUP BY run_id, k, fold, score
), a AS (
  SELECT *, sum(pos) OVER w AS pos_upto, sum(neg) OVER w AS neg_upto,
         sum(pos) OVER (PARTITION BY run_id, k, fold) AS p_all, sum(neg) OVER (PARTITION BY run_id, k, fold) AS n_all
  FROM s WINDOW w AS (PARTITION BY run_id, k, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
  SELECT run_id, k, fold, score AS threshold,
         CASE WHEN n_all = 0 THEN 0.0 ELSE neg_upto / n_all END AS fpr,
         CASE WHEN p_all = 0 THEN 0.0 ELSE pos_upto / p_all END AS tpr
  FROM a
  UNION ALL
  SELECT DISTINCT run_id, k, fold, NULL, 0.0, 0.0 FROM s
)
SELECT run_id, k, fold,
       CAST(row_number() OVER (PARTITION BY run_id, k, fold ORDER BY threshold DESC NULLS FIRST) - 1 AS INTEGER) AS point,
       threshold, fpr, tpr
FROM pts
