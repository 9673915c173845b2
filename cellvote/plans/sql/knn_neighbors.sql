WITH u AS (
  SELECT * FROM curated_samples
  WHERE label IN (2, 4) AND clump_thickness IS NOT NULL AND uniformity_cell_size IS NOT NULL
    AND uniformity_cell_shape IS NOT NULL AND marginal_adhesion IS NOT NULL
    AND single_epithelial_cell_size IS NOT NULL AND bare_nuclei IS NOT NULL AND bland_chromatin IS NOT NULL
    AND normal_nucleoli IS NOT NULL AND mitoses IS NOT NULL
), pairs AS (
  SELECT t.sample_id AS test_id, r.sample_id AS neighbor_id, r.label AS neighbor_label,
         (t.clump_thickness - r.clump_thickness)::DOUBLE ^ 2 + (t.uniformity_cell_size - r.uniformity_cell_size)::DOUBLE ^ 2
       + (t.uniformity_cell_shape - r.uniformity_cell_shape)::DOUBLE ^ 2 + (t.marginal_adhesion - r.marginal_adhesion)::DOUBLE ^ 2
       + (t.single_epithelial_cell_size - r.single_epithelial_cell_size)::DOUBLE ^ 2 + (t.bare_nuclei - r.bare_nuclei)::DOUBLE ^ 2
       + (t.bland_chromatin - r.bland_chromatin)::DOUBLE ^ 2 + (t.normal_nucleoli - r.normal_nucleoli)::DOUBLE ^ 2
       + (t.mitoses - r.mitoses)::DOUBLE ^ 2 AS d2
  FROM u t JOIN u r ON t.cohort = 'archive_94' AND r.cohort = 'baseline'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY d2, neighbor_id) AS rank FROM pairs
)
SELECT test_id, CAST(rank AS INTEGER) AS rank, neighbor_id, neighbor_label, sqrt(d2) AS distance
FROM ranked WHERE rank <= 5
