WITH c AS (
  SELECT run_id, k,
         count_if(label <> 4 AND prediction <> 4) AS tn, count_if(label <> 4 AND prediction = 4) AS fp,
         count_if(label = 4 AND prediction <> 4) AS fn, count_if(label = 4 AND prediction = 4) AS tp
  FROM scored_cases GROUP BY run_id, k
), r AS (
  SELECT run_id, k,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS specificity
  FROM c
)
SELECT run_id, k, accuracy, 1.0 - accuracy AS error_rate, sensitivity, specificity,
       sqrt(sensitivity * specificity) AS geometric_mean
FROM r
