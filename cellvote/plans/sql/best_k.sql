WITH @fold_metrics, sweep AS (
  SELECT run_id, k, round(avg(accuracy), 12) AS acc, round(avg(error_rate), 12) AS err FROM fm GROUP BY run_id, k
)
SELECT run_id, arg_max(k, (acc, -k)) AS best_k_accuracy, max(acc) AS best_accuracy,
       arg_min(k, (err, k)) AS best_k_error, min(err) AS best_error
FROM sweep GROUP BY run_id
