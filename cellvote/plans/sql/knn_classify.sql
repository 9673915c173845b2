WITH @baseline
SELECT sample_id, label, CAST(CASE WHEN pos >= 2 THEN 4 ELSE 2 END AS INTEGER) AS prediction FROM votes
