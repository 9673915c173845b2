WITH @ingest
SELECT s.lab, CAST(count(*) AS BIGINT) AS samples, CAST(count(*) FILTER (WHERE k.label = 4) AS BIGINT) AS malignant,
       count(*) FILTER (WHERE k.label = 4) / count(*) AS malignant_share
FROM kept k JOIN source_files s USING (file_id)
GROUP BY s.lab
