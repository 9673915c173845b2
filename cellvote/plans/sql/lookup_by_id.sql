SELECT sample_id, clump_thickness, uniformity_cell_size, uniformity_cell_shape, marginal_adhesion,
       single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, label, cohort
FROM curated_samples
WHERE sample_id IN (SELECT sample_id FROM scored_cases WHERE run_id = 1)
