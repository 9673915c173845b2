WITH @resolved_lines, per_file AS (
  SELECT s.file_id, CAST(s.received_at AS DATE) AS day,
         (SELECT count(DISTINCT l.line_no) FROM intake_rows l WHERE l.file_id = s.file_id) AS lines,
         (SELECT count(*) FROM clean c WHERE c.file_id = s.file_id) AS valid
  FROM source_files s
)
SELECT day, CAST(count(*) AS BIGINT) AS files, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(valid) AS BIGINT) AS valid
FROM per_file GROUP BY day
