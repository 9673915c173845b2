WITH cells AS (
  SELECT file_id, unnest(header) AS cell FROM source_files WHERE header IS NOT NULL
), syn AS (
  SELECT * FROM (VALUES
    ('id', 'id'), ('sample_code_number', 'id'), ('sam!', 'id'),
    ('clump_thickness', 'clump_thickness'), ('clump_thickness_ty', 'clump_thickness'),
    ('uniformity_cell_size', 'uniformity_cell_size'), ('uniformity_of_cell_size', 'uniformity_cell_size'),
    ('uniformity_cellsize_xx', 'uniformity_cell_size'), ('uni!', 'uniformity_cell_size'),
    ('uniformity_cell_shape', 'uniformity_cell_shape'), ('uniformity_of_cell_shape', 'uniformity_cell_shape'),
    ('marginal_adhesion', 'marginal_adhesion'), ('mar!', 'marginal_adhesion'),
    ('single_epithelial_cell_size', 'single_epithelial_cell_size'), ('sin!', 'single_epithelial_cell_size'),
    ('bare_nuclei', 'bare_nuclei'), ('barenucleix_wrong', 'bare_nuclei'),
    ('bland_chromatin', 'bland_chromatin'), ('normal_nucleoli', 'normal_nucleoli'),
    ('mitoses', 'mitoses'), ('mit!', 'mitoses'),
    ('class', 'class'), ('classtype_v1', 'class'), ('classtype', 'class'),
    ('col_0', 'id'), ('col_1', 'clump_thickness'), ('col_2', 'uniformity_cell_size'),
    ('col_3', 'uniformity_cell_shape'), ('col_4', 'marginal_adhesion'), ('col_5', 'single_epithelial_cell_size'),
    ('col_6', 'bare_nuclei'), ('col_7', 'bland_chromatin'), ('col_8', 'normal_nucleoli'), ('col_9', 'mitoses'),
    ('col_10', 'class')) AS t(spelling, canonical)
), n AS (
  SELECT file_id, replace(lower(trim(cell, E' \t\n\r\f\v')), ' ', '_') AS spelling FROM cells
)
SELECT n.spelling, max(s.canonical) AS canonical, CAST(count(DISTINCT n.file_id) AS BIGINT) AS files
FROM n LEFT JOIN syn s USING (spelling) GROUP BY n.spelling
