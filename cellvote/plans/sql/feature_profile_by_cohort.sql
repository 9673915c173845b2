WITH l AS (
  UNPIVOT (SELECT * FROM curated_samples WHERE label IN (2, 4))
  ON clump_thickness, uniformity_cell_size, uniformity_cell_shape, marginal_adhesion,
     single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses
  INTO NAME feature VALUE value
)
SELECT cohort, label, feature, CAST(count(value) AS BIGINT) AS samples, avg(value) AS mean,
       CAST(min(value) AS INTEGER) AS min, CAST(max(value) AS INTEGER) AS max
FROM l GROUP BY cohort, label, feature
