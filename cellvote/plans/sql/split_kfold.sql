WITH @kfold
SELECT CAST(fold AS BIGINT) AS fold, sample_id, 'test' AS role, CAST(1 AS BIGINT) AS weight FROM folded
