SELECT CAST(row_number() OVER (ORDER BY entered_at, sample_id) - 1 AS BIGINT) AS pos, sample_id
FROM curated_samples
