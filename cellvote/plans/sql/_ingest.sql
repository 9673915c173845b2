@resolved_lines, @records, tagged AS (
  SELECT received_at, file_id, line_no AS source_order, id, clump_thickness, uniformity_cell_size,
         uniformity_cell_shape, marginal_adhesion, single_epithelial_cell_size, bare_nuclei, bland_chromatin,
         normal_nucleoli, mitoses, label
  FROM clean
  UNION ALL
  SELECT received_at, file_id, record_id, id, clump_thickness, uniformity_cell_size, uniformity_cell_shape,
         marginal_adhesion, single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, label
  FROM record_samples
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, file_id, source_order) AS rn FROM tagged
), kept AS (
  SELECT * FROM ordered WHERE rn = 1
)
