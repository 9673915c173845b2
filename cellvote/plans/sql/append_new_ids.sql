WITH @ingest
SELECT id, clump_thickness, uniformity_cell_size, uniformity_cell_shape, marginal_adhesion,
       single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, label, file_id,
       CAST(received_at AS DATE) AS batch_date
FROM kept
