WITH @resolved_lines, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, file_id, line_no) AS rn FROM clean
)
SELECT id, file_id, line_no, clump_thickness, uniformity_cell_size, uniformity_cell_shape, marginal_adhesion,
       single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, label
FROM ranked WHERE rn = 1
