WITH c AS (
  SELECT run_id, k,
         CAST(count_if(label <> 4 AND prediction <> 4) AS BIGINT) AS tn, CAST(count_if(label <> 4 AND prediction = 4) AS BIGINT) AS fp,
         CAST(count_if(label = 4 AND prediction <> 4) AS BIGINT) AS fn, CAST(count_if(label = 4 AND prediction = 4) AS BIGINT) AS tp
  FROM scored_cases GROUP BY run_id, k
), s AS (
  SELECT run_id, k, score, count_if(label = 4) AS pos, count_if(label <> 4) AS neg
  FROM scored_cases WHERE score IS NOT NULL GROUP BY run_id, k, score
), a AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id, k ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
         sum(pos) OVER (PARTITION BY run_id, k) AS p_all, sum(neg) OVER (PARTITION BY run_id, k) AS n_all
  FROM s
), u AS (
  SELECT run_id, k, CASE WHEN max(p_all) = 0 OR max(n_all) = 0 THEN 0.5
                         ELSE sum(neg * (pos_above + pos / 2.0)) / (max(p_all)::DOUBLE * max(n_all)) END AS auc
  FROM a GROUP BY run_id, k
), r AS (
  SELECT c.*, CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS specificity, u.auc
  FROM c LEFT JOIN u USING (run_id, k)
)
SELECT run_id, k, tn, fp, fn, tp, accuracy, 1.0 - accuracy AS error_rate, sensitivity, specificity,
       sqrt(sensitivity * specificity) AS geometric_mean, auc
FROM r
