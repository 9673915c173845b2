WITH @fold_metrics
SELECT run_id, k, avg(accuracy) AS accuracy, avg(error_rate) AS error_rate, avg(sensitivity) AS sensitivity,
       avg(specificity) AS specificity, avg(geometric_mean) AS geometric_mean, avg(auc) AS auc
FROM fm GROUP BY run_id, k
