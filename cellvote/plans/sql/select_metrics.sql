WITH names AS (
  SELECT * FROM (VALUES ('accuracy', 1), ('error_rate', 2), ('sensitivity', 3), ('specificity', 4),
                        ('geometric_mean', 5), ('auc', 6)) AS t(metric, position)
), req AS (
  SELECT run_id, metrics, list_transform(metrics, lambda m: lower(trim(m))) AS wanted FROM eval_runs
)
SELECT r.run_id, n.metric, CAST(n.position AS INTEGER) AS position
FROM req r JOIN names n
  ON r.metrics IS NULL OR list_contains(r.wanted, 'all') OR list_contains(r.wanted, n.metric)
