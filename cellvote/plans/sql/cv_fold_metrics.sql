WITH @fold_metrics
SELECT * FROM fm
