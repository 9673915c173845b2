ws AS (
  SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS chars
), canon(canonical, idx) AS (
  VALUES ('id', 0), ('clump_thickness', 1), ('uniformity_cell_size', 2), ('uniformity_cell_shape', 3),
         ('marginal_adhesion', 4), ('single_epithelial_cell_size', 5), ('bare_nuclei', 6),
         ('bland_chromatin', 7), ('normal_nucleoli', 8), ('mitoses', 9), ('class', 10)
), synonyms(spelling, canonical) AS (
  SELECT canonical, canonical FROM canon
  UNION ALL VALUES ('sample_code_number', 'id'), ('sam!', 'id'), ('clump_thickness_ty', 'clump_thickness'),
         ('uniformity_of_cell_size', 'uniformity_cell_size'), ('uniformity_cellsize_xx', 'uniformity_cell_size'),
         ('uni!', 'uniformity_cell_size'), ('uniformity_of_cell_shape', 'uniformity_cell_shape'),
         ('mar!', 'marginal_adhesion'), ('sin!', 'single_epithelial_cell_size'), ('barenucleix_wrong', 'bare_nuclei'),
         ('mit!', 'mitoses'), ('classtype_v1', 'class'), ('classtype', 'class')
), files AS (
  SELECT *, lower(regexp_extract(path, '\.([^./\\]+)$', 1)) AS ext FROM source_files
), cells AS (
  SELECT f.file_id, r.range AS position, f.header[r.range + 1] AS cell,
         regexp_replace(lower(trim(f.header[r.range + 1], (SELECT chars FROM ws))), ' ', '_', 'g') AS spelling
  FROM files f, range(len(f.header)) r
  WHERE f.header IS NOT NULL
), by_name AS (
  SELECT c.file_id, c.position, c.cell, c.spelling,
         coalesce(p.canonical, s.canonical) AS canonical,
         CASE WHEN p.canonical IS NOT NULL THEN 'positional' WHEN s.canonical IS NOT NULL THEN 'synonym' END AS matched_by
  FROM cells c
  LEFT JOIN canon p ON regexp_full_match(c.cell, 'col_([0-9]|10)') AND p.idx = TRY_CAST(substr(c.cell, 5) AS INTEGER)
  LEFT JOIN synonyms s ON s.spelling = c.spelling
), alias_pairs AS (
  SELECT f.file_id, e.key AS canonical, e.value AS alias_name
  FROM files f, unnest(map_entries(f.aliases)) AS u(e)
  WHERE f.header IS NOT NULL AND f.aliases IS NOT NULL AND e.value IS NOT NULL
), matches AS (
  SELECT file_id, canonical, 1 AS priority, position, matched_by FROM by_name WHERE canonical IS NOT NULL
  UNION ALL
  SELECT c.file_id, a.canonical, 0, c.position, 'alias'
  FROM cells c JOIN alias_pairs a ON a.file_id = c.file_id
   AND trim(c.cell, (SELECT chars FROM ws)) = trim(a.alias_name, (SELECT chars FROM ws))
  WHERE a.canonical IN (SELECT canonical FROM canon)
), best AS (
  SELECT file_id, canonical, arg_min(position, (priority, position)) AS position,
         arg_min(matched_by, (priority, position)) AS matched_by
  FROM matches GROUP BY file_id, canonical
), resolved AS (
  SELECT f.file_id, k.canonical, k.idx, CAST(b.position AS INTEGER) AS position, b.matched_by
  FROM files f CROSS JOIN canon k
  LEFT JOIN best b ON b.file_id = f.file_id AND b.canonical = k.canonical
  WHERE f.header IS NOT NULL
), loadable AS (
  SELECT f.file_id, f.received_at,
         max(CASE WHEN r.canonical = 'id' THEN r.position END) AS p_id,
         max(CASE WHEN r.canonical = 'clump_thickness' THEN r.position END) AS p_f1,
         max(CASE WHEN r.canonical = 'uniformity_cell_size' THEN r.position END) AS p_f2,
         max(CASE WHEN r.canonical = 'uniformity_cell_shape' THEN r.position END) AS p_f3,
         max(CASE WHEN r.canonical = 'marginal_adhesion' THEN r.position END) AS p_f4,
         max(CASE WHEN r.canonical = 'single_epithelial_cell_size' THEN r.position END) AS p_f5,
         max(CASE WHEN r.canonical = 'bare_nuclei' THEN r.position END) AS p_f6,
         max(CASE WHEN r.canonical = 'bland_chromatin' THEN r.position END) AS p_f7,
         max(CASE WHEN r.canonical = 'normal_nucleoli' THEN r.position END) AS p_f8,
         max(CASE WHEN r.canonical = 'mitoses' THEN r.position END) AS p_f9,
         max(CASE WHEN r.canonical = 'class' THEN r.position END) AS p_class,
         count(r.position) AS n_resolved
  FROM files f JOIN resolved r USING (file_id)
  WHERE f.ext IN ('csv', 'txt', 'tsv', 'xlsx')
  GROUP BY f.file_id, f.received_at
  HAVING count(r.position) = 11
), lines AS (
  SELECT DISTINCT ON (file_id, line_no) * FROM intake_rows
), raw AS (
  SELECT l.file_id, l.line_no, f.received_at,
         list_value(l.cell_0, l.cell_1, l.cell_2, l.cell_3, l.cell_4, l.cell_5, l.cell_6, l.cell_7, l.cell_8,
                    l.cell_9, l.cell_10, l.cell_11) AS c, f.*
  FROM lines l JOIN loadable f USING (file_id)
), raw_cells AS (
  SELECT file_id, line_no, received_at,
         c[p_id + 1] AS r_id, c[p_class + 1] AS r_class,
         c[p_f1 + 1] AS r_f1, c[p_f2 + 1] AS r_f2, c[p_f3 + 1] AS r_f3, c[p_f4 + 1] AS r_f4, c[p_f5 + 1] AS r_f5,
         c[p_f6 + 1] AS r_f6, c[p_f7 + 1] AS r_f7, c[p_f8 + 1] AS r_f8, c[p_f9 + 1] AS r_f9
  FROM raw
), cell_long AS (
  SELECT file_id, line_no, received_at, canonical, ord, value FROM raw_cells
  UNPIVOT INCLUDE NULLS (value FOR canonical IN (r_id AS 'id', r_class AS 'class', r_f1 AS 'clump_thickness',
      r_f2 AS 'uniformity_cell_size', r_f3 AS 'uniformity_cell_shape', r_f4 AS 'marginal_adhesion',
      r_f5 AS 'single_epithelial_cell_size', r_f6 AS 'bare_nuclei', r_f7 AS 'bland_chromatin',
      r_f8 AS 'normal_nucleoli', r_f9 AS 'mitoses'))
  JOIN (SELECT canonical, idx AS ord FROM canon) USING (canonical)
), cell_text AS (
  SELECT *, trim(value, (SELECT chars FROM ws)) AS t,
         CASE canonical WHEN 'id' THEN 0 WHEN 'class' THEN 1 ELSE ord + 1 END AS check_order
  FROM cell_long
), cell_values AS (
  SELECT *,
    value IS NULL OR t = '' AS miss,
    CASE
      WHEN canonical = 'id' THEN
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(t AS DECIMAL(38, 10))) AS BIGINT) END
      WHEN canonical = 'class' THEN
        CASE WHEN lower(t) = 'benign' THEN 2
             WHEN contains(lower(t), 'malignant') OR contains(lower(t), 'maligant') THEN 4
             WHEN regexp_full_match(lower(t), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND TRY_CAST(t AS DOUBLE) IN (2, 4) THEN CAST(TRY_CAST(t AS DOUBLE) AS BIGINT) END
      ELSE
        CASE WHEN regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND round_even(TRY_CAST(replace(t, ',', '.') AS DOUBLE), 0) BETWEEN 1 AND 10
             THEN CAST(round_even(TRY_CAST(replace(t, ',', '.') AS DOUBLE), 0) AS BIGINT) END
    END AS v,
    CASE
      WHEN canonical = 'class' THEN regexp_full_match(lower(t), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(t AS DOUBLE) IS NOT NULL
      WHEN canonical = 'id' THEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
      ELSE regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    END AS plain
  FROM cell_text
), line_values AS (
  SELECT file_id, line_no, received_at,
         bool_and(coalesce(miss, false)) AS blank,
         count(v) = 11 AS valid,
         max(CASE WHEN canonical = 'id' THEN v END) AS id,
         CAST(max(CASE WHEN canonical = 'clump_thickness' THEN v END) AS INTEGER) AS clump_thickness,
         CAST(max(CASE WHEN canonical = 'uniformity_cell_size' THEN v END) AS INTEGER) AS uniformity_cell_size,
         CAST(max(CASE WHEN canonical = 'uniformity_cell_shape' THEN v END) AS INTEGER) AS uniformity_cell_shape,
         CAST(max(CASE WHEN canonical = 'marginal_adhesion' THEN v END) AS INTEGER) AS marginal_adhesion,
         CAST(max(CASE WHEN canonical = 'single_epithelial_cell_size' THEN v END) AS INTEGER) AS single_epithelial_cell_size,
         CAST(max(CASE WHEN canonical = 'bare_nuclei' THEN v END) AS INTEGER) AS bare_nuclei,
         CAST(max(CASE WHEN canonical = 'bland_chromatin' THEN v END) AS INTEGER) AS bland_chromatin,
         CAST(max(CASE WHEN canonical = 'normal_nucleoli' THEN v END) AS INTEGER) AS normal_nucleoli,
         CAST(max(CASE WHEN canonical = 'mitoses' THEN v END) AS INTEGER) AS mitoses,
         CAST(max(CASE WHEN canonical = 'class' THEN v END) AS INTEGER) AS label,
         arg_min(canonical, check_order) FILTER (WHERE v IS NULL) AS reason,
         arg_min_null(value, check_order) FILTER (WHERE v IS NULL) AS raw_value
  FROM cell_values GROUP BY file_id, line_no, received_at
), clean AS (
  SELECT file_id, line_no, received_at, id, clump_thickness, uniformity_cell_size, uniformity_cell_shape,
         marginal_adhesion, single_epithelial_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, label
  FROM line_values WHERE valid
)
