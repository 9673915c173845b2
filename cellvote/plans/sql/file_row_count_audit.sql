WITH l AS (SELECT file_id, count(DISTINCT line_no) AS d, count(*) AS r FROM intake_rows GROUP BY file_id),
rc AS (SELECT file_id, count(*) AS n FROM loose_records GROUP BY file_id),
a AS (
  SELECT f.file_id, f.declared_rows, CAST(coalesce(l.d, 0) + coalesce(rc.n, 0) AS BIGINT) AS delivered,
         CAST(coalesce(l.r - l.d, 0) AS BIGINT) AS copies
  FROM source_files f LEFT JOIN l USING (file_id) LEFT JOIN rc USING (file_id)
)
SELECT file_id, declared_rows, delivered, copies,
       CASE WHEN declared_rows IS NULL THEN 'unknown' WHEN delivered < declared_rows THEN 'short'
            WHEN delivered > declared_rows THEN 'over' ELSE 'ok' END AS status
FROM a
