WITH @ingest, delivered AS (
  SELECT file_id, count(DISTINCT line_no) AS n FROM intake_rows GROUP BY file_id
  UNION ALL
  SELECT file_id, count(*) FROM loose_records GROUP BY file_id
), per_file AS (
  SELECT s.file_id, s.lab,
         coalesce((SELECT sum(n) FROM delivered d WHERE d.file_id = s.file_id), 0) AS lines,
         (SELECT count(*) FROM tagged t WHERE t.file_id = s.file_id) AS valid,
         (SELECT count(*) FROM ordered o WHERE o.file_id = s.file_id AND o.rn > 1) AS resubmitted
  FROM source_files s
), rejected AS (
  SELECT f.file_id FROM files f
  LEFT JOIN (SELECT file_id, count(position) AS n FROM resolved GROUP BY file_id) r USING (file_id)
  WHERE f.ext NOT IN ('csv', 'txt', 'tsv', 'xlsx', 'json')
     OR (f.ext IN ('csv', 'txt', 'tsv', 'xlsx') AND coalesce(r.n, 0) < 11)
     OR (f.file_id NOT IN (SELECT file_id FROM intake_rows) AND f.file_id NOT IN (SELECT file_id FROM loose_records))
)
SELECT lab, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE file_id IN (SELECT file_id FROM rejected)) AS BIGINT) AS rejected,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(valid) AS BIGINT) AS valid,
       CASE WHEN sum(lines) > 0 THEN sum(valid) / sum(lines) END AS valid_share,
       CAST(sum(resubmitted) AS BIGINT) AS resubmitted
FROM per_file GROUP BY lab
