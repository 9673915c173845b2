WITH @fold_metrics, mean_auc AS (
  SELECT run_id, k, avg(auc) AS mean_fold_auc FROM fm GROUP BY run_id, k
), ps AS (
  SELECT run_id, k, score, count_if(label = 4) AS pos, count_if(label <> 4) AS neg
  FROM scored_cases WHERE score IS NOT NULL GROUP BY run_id, k, score
), pa AS (
  SELECT *, sum(pos) OVER w AS pos_upto, sum(neg) OVER w AS neg_upto,
         sum(pos) OVER (PARTITION BY run_id, k) AS p_all, sum(neg) OVER (PARTITION BY run_id, k) AS n_all
  FROM ps WINDOW w AS (PARTITION BY run_id, k ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
  SELECT run_id, k, score AS threshold, CASE WHEN n_all = 0 THEN 0.0 ELSE neg_upto / n_all END AS fpr,
         CASE WHEN p_all = 0 THEN 0.0 ELSE pos_upto / p_all END AS tpr
  FROM pa
  UNION ALL
  SELECT DISTINCT run_id, k, NULL, 0.0, 0.0 FROM ps
)
SELECT p.run_id, p.k,
       CAST(row_number() OVER (PARTITION BY p.run_id, p.k ORDER BY p.threshold DESC NULLS FIRST) - 1 AS INTEGER) AS point,
       p.threshold, p.fpr, p.tpr, m.mean_fold_auc
FROM pts p LEFT JOIN mean_auc m USING (run_id, k)
