WITH @baseline
SELECT sample_id, cohort, [x1, x2, x3, x4, x5, x6, x7, x8, x9] AS features FROM test
