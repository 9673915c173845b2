WITH @fold_metrics, long AS (
  UNPIVOT (SELECT run_id, k, fold, accuracy, error_rate, sensitivity, specificity, geometric_mean, auc FROM fm)
  ON accuracy, error_rate, sensitivity, specificity, geometric_mean, auc INTO NAME metric VALUE value
)
SELECT run_id, k, metric, avg(value) AS mean, stddev_pop(value) AS std FROM long GROUP BY run_id, k, metric
