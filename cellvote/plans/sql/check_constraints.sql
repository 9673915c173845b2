WITH cells AS (
  SELECT 'clump_thickness' AS rule, sample_id, clump_thickness AS value FROM curated_samples
  UNION ALL SELECT 'uniformity_cell_size', sample_id, uniformity_cell_size FROM curated_samples
  UNION ALL SELECT 'uniformity_cell_shape', sample_id, uniformity_cell_shape FROM curated_samples
  UNION ALL SELECT 'marginal_adhesion', sample_id, marginal_adhesion FROM curated_samples
  UNION ALL SELECT 'single_epithelial_cell_size', sample_id, single_epithelial_cell_size FROM curated_samples
  UNION ALL SELECT 'bare_nuclei', sample_id, bare_nuclei FROM curated_samples
  UNION ALL SELECT 'bland_chromatin', sample_id, bland_chromatin FROM curated_samples
  UNION ALL SELECT 'normal_nucleoli', sample_id, normal_nucleoli FROM curated_samples
  UNION ALL SELECT 'mitoses', sample_id, mitoses FROM curated_samples
  UNION ALL SELECT 'label', sample_id, label FROM curated_samples
), flagged AS (
  SELECT rule, sample_id,
         CASE WHEN rule = 'label' THEN value IS NULL OR value NOT IN (2, 4)
              ELSE value IS NULL OR value < 1 OR value > 10 END AS bad
  FROM cells
)
SELECT rule, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations,
       min(sample_id) FILTER (WHERE bad) AS example_id
FROM flagged GROUP BY rule
