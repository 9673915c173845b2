WITH @resolved_lines
SELECT file_id, line_no, id, clump_thickness, uniformity_cell_size, uniformity_cell_shape, marginal_adhesion,
       single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, label
FROM clean
