usable AS (
  SELECT * FROM curated_samples
  WHERE label IN (2, 4) AND clump_thickness IS NOT NULL AND uniformity_cell_size IS NOT NULL
    AND uniformity_cell_shape IS NOT NULL AND marginal_adhesion IS NOT NULL
    AND single_epithelial_cell_size IS NOT NULL AND bare_nuclei IS NOT NULL AND bland_chromatin IS NOT NULL
    AND normal_nucleoli IS NOT NULL AND mitoses IS NOT NULL
)
