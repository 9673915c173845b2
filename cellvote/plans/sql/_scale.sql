CASE WHEN p.hi1 - p.lo1 > 0 THEN (CAST(s.clump_thickness AS DOUBLE) - p.lo1) / (p.hi1 - p.lo1) ELSE 0.0 END AS x1,
CASE WHEN p.hi2 - p.lo2 > 0 THEN (CAST(s.uniformity_cell_size AS DOUBLE) - p.lo2) / (p.hi2 - p.lo2) ELSE 0.0 END AS x2,
CASE WHEN p.hi3 - p.lo3 > 0 THEN (CAST(s.uniformity_cell_shape AS DOUBLE) - p.lo3) / (p.hi3 - p.lo3) ELSE 0.0 END AS x3,
CASE WHEN p.hi4 - p.lo4 > 0 THEN (CAST(s.marginal_adhesion AS DOUBLE) - p.lo4) / (p.hi4 - p.lo4) ELSE 0.0 END AS x4,
CASE WHEN p.hi5 - p.lo5 > 0 THEN (CAST(s.single_epithelial_cell_size AS DOUBLE) - p.lo5) / (p.hi5 - p.lo5) ELSE 0.0 END AS x5,
CASE WHEN p.hi6 - p.lo6 > 0 THEN (CAST(s.bare_nuclei AS DOUBLE) - p.lo6) / (p.hi6 - p.lo6) ELSE 0.0 END AS x6,
CASE WHEN p.hi7 - p.lo7 > 0 THEN (CAST(s.bland_chromatin AS DOUBLE) - p.lo7) / (p.hi7 - p.lo7) ELSE 0.0 END AS x7,
CASE WHEN p.hi8 - p.lo8 > 0 THEN (CAST(s.normal_nucleoli AS DOUBLE) - p.lo8) / (p.hi8 - p.lo8) ELSE 0.0 END AS x8,
CASE WHEN p.hi9 - p.lo9 > 0 THEN (CAST(s.mitoses AS DOUBLE) - p.lo9) / (p.hi9 - p.lo9) ELSE 0.0 END AS x9
