WITH m AS (
  SELECT * FROM (VALUES ('holdout', 'holdout'), ('random_subsampling', 'random_subsampling'), ('kfold', 'kfold'),
                        ('k-fold', 'kfold'), ('loocv', 'leave_one_out'), ('leave-one-out', 'leave_one_out'),
                        ('lpocv', 'leave_p_out'), ('leave-p-out', 'leave_p_out'), ('stratified', 'stratified_kfold'),
                        ('stratified_kfold', 'stratified_kfold'), ('stratified_shuffle', 'stratified_shuffle'),
                        ('bootstrap', 'bootstrap')) AS t(spelling, canonical)
)
SELECT e.run_id, e.strategy AS strategy_raw, m.canonical AS strategy, m.canonical IS NOT NULL AS valid
FROM eval_runs e LEFT JOIN m ON replace(lower(trim(e.strategy)), ' ', '_') = m.spelling
