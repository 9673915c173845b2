@usable, p AS (
  SELECT min(clump_thickness) AS lo1, max(clump_thickness) AS hi1,
         min(uniformity_cell_size) AS lo2, max(uniformity_cell_size) AS hi2,
         min(uniformity_cell_shape) AS lo3, max(uniformity_cell_shape) AS hi3,
         min(marginal_adhesion) AS lo4, max(marginal_adhesion) AS hi4,
         min(single_epithelial_cell_size) AS lo5, max(single_epithelial_cell_size) AS hi5,
         min(bare_nuclei) AS lo6, max(bare_nuclei) AS hi6,
         min(bland_chromatin) AS lo7, max(bland_chromatin) AS hi7,
         min(normal_nucleoli) AS lo8, max(normal_nucleoli) AS hi8,
         min(mitoses) AS lo9, max(mitoses) AS hi9
  FROM usable WHERE cohort = 'baseline'
), scaled AS (
  SELECT s.sample_id, s.cohort, s.label, @scale FROM usable s, p
), train AS (
  SELECT * FROM scaled WHERE cohort = 'baseline'
), test AS (
  SELECT * FROM scaled WHERE cohort <> 'baseline'
), top3 AS (
  SELECT a.sample_id, a.cohort, a.label, b.sample_id AS train_id, b.label AS train_label,
         row_number() OVER (PARTITION BY a.sample_id ORDER BY round(@dist, 9), b.sample_id) AS r
  FROM test a, train b
  QUALIFY r <= 3
), votes AS (
  SELECT sample_id, cohort, label, count(*) FILTER (WHERE train_label = 4) AS pos, count(*) AS n
  FROM top3 GROUP BY sample_id, cohort, label
)
