grid AS (
  SELECT DISTINCT s.run_id, s.k, CAST(f.fold AS BIGINT) AS fold
  FROM scored_cases s JOIN eval_runs e USING (run_id), range(1, e.n_splits + 1) AS f(fold)
), c AS (
  SELECT run_id, k, fold,
         count_if(label <> 4 AND prediction <> 4) AS tn, count_if(label <> 4 AND prediction = 4) AS fp,
         count_if(label = 4 AND prediction <> 4) AS fn, count_if(label = 4 AND prediction = 4) AS tp
  FROM scored_cases GROUP BY run_id, k, fold
), s AS (
  SELECT run_id, k, fold, score, count_if(label = 4) AS pos, count_if(label <> 4) AS neg
  FROM scored_cases WHERE score IS NOT NULL GROUP BY run_id, k, fold, score
), a AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id, k, fold ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
         sum(pos) OVER (PARTITION BY run_id, k, fold) AS p_all, sum(neg) OVER (PARTITION BY run_id, k, fold) AS n_all
  FROM s
), u AS (
  SELECT run_id, k, fold,
         CASE WHEN max(p_all) = 0 OR max(n_all) = 0 THEN 0.5
              ELSE sum(neg * (pos_above + pos / 2.0)) / (max(p_all)::DOUBLE * max(n_all)) END AS auc
  FROM a GROUP BY run_id, k, fold
), m AS (
  SELECT g.run_id, g.k, g.fold,
         CAST(coalesce(c.tn, 0) AS BIGINT) AS tn, CAST(coalesce(c.fp, 0) AS BIGINT) AS fp,
         CAST(coalesce(c.fn, 0) AS BIGINT) AS fn, CAST(coalesce(c.tp, 0) AS BIGINT) AS tp,
         coalesce(u.auc, 0.5) AS auc
  FROM grid g LEFT JOIN c USING (run_id, k, fold) LEFT JOIN u USING (run_id, k, fold)
), r AS (
  SELECT *,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS specificity
  FROM m
), fm AS (
  SELECT run_id, k, fold, tn, fp, fn, tp, accuracy, 1.0 - accuracy AS error_rate, sensitivity, specificity,
       sqrt(sensitivity * specificity) AS geometric_mean, auc
FROM r
)
