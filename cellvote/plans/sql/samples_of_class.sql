SELECT sample_id, label, cohort, label = 4 AS is_malignant, label = 2 AS is_benign
FROM curated_samples WHERE label = 4
