@fold_metrics, chosen AS (
  SELECT r.run_id, n.metric
  FROM (SELECT run_id, metrics, list_transform(metrics, lambda m: lower(trim(m))) AS wanted FROM eval_runs) r
  JOIN (VALUES ('accuracy'), ('error_rate'), ('sensitivity'), ('specificity'), ('geometric_mean'), ('auc')) AS n(metric)
    ON r.metrics IS NULL OR list_contains(r.wanted, 'all') OR list_contains(r.wanted, n.metric)
), sel AS (
  SELECT run_id,
         bool_or(metric = 'accuracy') AS s_acc, bool_or(metric = 'error_rate') AS s_err,
         bool_or(metric = 'sensitivity') AS s_sen, bool_or(metric = 'specificity') AS s_spe,
         bool_or(metric = 'geometric_mean') AS s_gm, bool_or(metric = 'auc') AS s_auc
  FROM chosen GROUP BY run_id
), names(raw, canonical) AS (
  VALUES ('holdout', 'holdout'), ('random_subsampling', 'random_subsampling'), ('kfold', 'kfold'),
         ('k-fold', 'kfold'), ('loocv', 'leave_one_out'), ('leave-one-out', 'leave_one_out'),
         ('lpocv', 'leave_p_out'), ('leave-p-out', 'leave_p_out'), ('stratified', 'stratified_kfold'),
         ('stratified_kfold', 'stratified_kfold'), ('stratified_shuffle', 'stratified_shuffle'),
         ('bootstrap', 'bootstrap')
), agg AS (
  SELECT run_id, k, avg(accuracy) AS a_acc, stddev_pop(accuracy) AS d_acc, avg(error_rate) AS a_err,
         stddev_pop(error_rate) AS d_err, avg(sensitivity) AS a_sen, stddev_pop(sensitivity) AS d_sen,
         avg(specificity) AS a_spe, stddev_pop(specificity) AS d_spe, avg(geometric_mean) AS a_gm,
         stddev_pop(geometric_mean) AS d_gm, avg(auc) AS a_auc, stddev_pop(auc) AS d_auc,
         CAST(sum(tn) AS BIGINT) AS tn, CAST(sum(fp) AS BIGINT) AS fp, CAST(sum(fn) AS BIGINT) AS fn,
         CAST(sum(tp) AS BIGINT) AS tp
  FROM fm GROUP BY run_id, k
), summary AS (
  SELECT a.run_id, a.k, n.canonical AS strategy, CAST(e.n_splits AS INTEGER) AS n_splits,
         CAST((SELECT count(*) FROM scored_cases c WHERE c.run_id = a.run_id AND c.k = a.k) AS BIGINT) AS n_samples,
         CASE WHEN s.s_acc THEN a_acc END AS avg_accuracy, CASE WHEN s.s_acc THEN d_acc END AS std_accuracy,
         CASE WHEN s.s_err THEN a_err END AS avg_error_rate, CASE WHEN s.s_err THEN d_err END AS std_error_rate,
         CASE WHEN s.s_sen THEN a_sen END AS avg_sensitivity, CASE WHEN s.s_sen THEN d_sen END AS std_sensitivity,
         CASE WHEN s.s_spe THEN a_spe END AS avg_specificity, CASE WHEN s.s_spe THEN d_spe END AS std_specificity,
         CASE WHEN s.s_gm THEN a_gm END AS avg_geometric_mean, CASE WHEN s.s_gm THEN d_gm END AS std_geometric_mean,
         CASE WHEN s.s_auc THEN a_auc END AS avg_auc, CASE WHEN s.s_auc THEN d_auc END AS std_auc,
         a.tn, a.fp, a.fn, a.tp
  FROM agg a JOIN eval_runs e USING (run_id)
  LEFT JOIN sel s USING (run_id)
  LEFT JOIN names n ON n.raw = regexp_replace(lower(trim(e.strategy)), ' ', '_', 'g')
)
