WITH @resolved_lines
SELECT id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT file_id) AS BIGINT) AS n_files,
       count(DISTINCT label) > 1 AS label_conflict,
       count(DISTINCT (clump_thickness, uniformity_cell_size, uniformity_cell_shape, marginal_adhesion,
                       single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses)) > 1
         AS feature_conflict
FROM clean GROUP BY id HAVING count(*) >= 2
