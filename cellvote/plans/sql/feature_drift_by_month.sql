WITH rows AS (
  SELECT *, CAST(date_trunc('month', entered_at) AS DATE) AS month FROM curated_samples WHERE label IN (2, 4)
), share AS (
  SELECT month, count(*) FILTER (WHERE label = 4) / count(*) AS malignant_share FROM rows GROUP BY month
), long AS (
  SELECT month, feature, value FROM rows
  UNPIVOT INCLUDE NULLS (value FOR feature IN (clump_thickness, uniformity_cell_size, uniformity_cell_shape,
      marginal_adhesion, single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses))
)
SELECT l.month, l.feature, CAST(count(l.value) AS BIGINT) AS samples, avg(l.value) AS mean, s.malignant_share
FROM long l JOIN share s USING (month)
GROUP BY l.month, l.feature, s.malignant_share
