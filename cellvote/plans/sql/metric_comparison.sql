WITH @summary, wide AS (
  SELECT run_id, k, coalesce(avg_accuracy, 0.0) AS accuracy, coalesce(avg_error_rate, 0.0) AS error_rate,
         coalesce(avg_sensitivity, 0.0) AS sensitivity, coalesce(avg_specificity, 0.0) AS specificity,
         coalesce(avg_geometric_mean, 0.0) AS geometric_mean
  FROM summary
)
UNPIVOT wide ON accuracy, error_rate, sensitivity, specificity, geometric_mean INTO NAME metric VALUE value
