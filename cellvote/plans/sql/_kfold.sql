@usable, keyed AS (
  SELECT *, CAST(('0x' || substr(md5('42:0:' || CAST(sample_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h FROM usable
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY h, sample_id) - 1 AS rnk, count(*) OVER () AS n FROM keyed
), folded AS (
  SELECT *, 1 + CASE WHEN rnk < (n % 5) * (n // 5 + 1) THEN rnk // (n // 5 + 1)
                     ELSE (n % 5) + (rnk - (n % 5) * (n // 5 + 1)) // (n // 5) END AS fold
  FROM ranked
), fold_params AS (
  SELECT f.fold,
         min(t.clump_thickness) AS lo1, max(t.clump_thickness) AS hi1,
         min(t.uniformity_cell_size) AS lo2, max(t.uniformity_cell_size) AS hi2,
         min(t.uniformity_cell_shape) AS lo3, max(t.uniformity_cell_shape) AS hi3,
         min(t.marginal_adhesion) AS lo4, max(t.marginal_adhesion) AS hi4,
         min(t.single_epithelial_cell_size) AS lo5, max(t.single_epithelial_cell_size) AS hi5,
         min(t.bare_nuclei) AS lo6, max(t.bare_nuclei) AS hi6,
         min(t.bland_chromatin) AS lo7, max(t.bland_chromatin) AS hi7,
         min(t.normal_nucleoli) AS lo8, max(t.normal_nucleoli) AS hi8,
         min(t.mitoses) AS lo9, max(t.mitoses) AS hi9
  FROM (SELECT DISTINCT fold FROM folded) f JOIN folded t ON t.fold <> f.fold
  GROUP BY f.fold
)
