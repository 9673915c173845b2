WITH @resolved_lines, per_file AS (
  SELECT f.file_id, f.path, f.ext,
         string_agg(CASE WHEN r.position IS NULL THEN r.canonical END, ',' ORDER BY r.idx) AS missing,
         count(r.position) AS n_resolved
  FROM files f LEFT JOIN resolved r USING (file_id)
  GROUP BY f.file_id, f.path, f.ext
), with_rows AS (
  SELECT p.*, (p.file_id IN (SELECT file_id FROM intake_rows) OR p.file_id IN (SELECT file_id FROM loose_records))
              AS has_rows
  FROM per_file p
), reasons AS (
  SELECT file_id, path,
         CASE WHEN ext NOT IN ('csv', 'txt', 'tsv', 'xlsx', 'json') THEN 'unsupported_format'
              WHEN ext IN ('csv', 'txt', 'tsv', 'xlsx') AND n_resolved < 11 THEN 'missing_column'
              WHEN NOT has_rows THEN 'no_rows' END AS reason,
         CASE WHEN n_resolved = 0 THEN 'id,clump_thickness,uniformity_cell_size,uniformity_cell_shape,marginal_adhesion,single_epithelial_cell_size,bare_nuclei,bland_chromatin,normal_nucleoli,mitoses,class'
              ELSE missing END AS missing
  FROM with_rows
)
SELECT file_id, path, reason, CASE WHEN reason = 'missing_column' THEN missing END AS missing
FROM reasons WHERE reason IS NOT NULL
