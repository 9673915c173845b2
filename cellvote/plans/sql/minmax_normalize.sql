WITH @usable, p AS (
  SELECT cohort, min(clump_thickness) AS lo1, max(clump_thickness) AS hi1,
         min(uniformity_cell_size) AS lo2, max(uniformity_cell_size) AS hi2,
         min(uniformity_cell_shape) AS lo3, max(uniformity_cell_shape) AS hi3,
         min(marginal_adhesion) AS lo4, max(marginal_adhesion) AS hi4,
         min(single_epithelial_cell_size) AS lo5, max(single_epithelial_cell_size) AS hi5,
         min(bare_nuclei) AS lo6, max(bare_nuclei) AS hi6,
         min(bland_chromatin) AS lo7, max(bland_chromatin) AS hi7,
         min(normal_nucleoli) AS lo8, max(normal_nucleoli) AS hi8,
         min(mitoses) AS lo9, max(mitoses) AS hi9
  FROM usable GROUP BY cohort
), scaled AS (
  SELECT s.sample_id, s.cohort, @scale FROM usable s JOIN p USING (cohort)
)
SELECT sample_id, cohort, [x1, x2, x3, x4, x5, x6, x7, x8, x9] AS features FROM scaled
