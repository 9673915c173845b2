WITH @usable
SELECT CAST(row_number() OVER (ORDER BY entered_at, sample_id) AS BIGINT) AS fold, sample_id, 'test' AS role,
       CAST(1 AS BIGINT) AS weight
FROM usable
