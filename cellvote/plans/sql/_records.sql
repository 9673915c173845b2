json_files AS (
  SELECT file_id, aliases, received_at FROM source_files
  WHERE lower(regexp_extract(path, '\.([^./\\]+)$', 1)) = 'json'
), entries AS (
  SELECT r.record_id, r.file_id, f.received_at, f.aliases,
         list_transform(map_entries(r.fields), lambda e: {'k': replace(e.key, '-', '_'), 'v': e.value}) AS kv
  FROM loose_records r JOIN json_files f USING (file_id)
), lookups AS (
  SELECT record_id, file_id, received_at, kv,
         replace(aliases['id'], '-', '_') AS a_id, replace(aliases['class'], '-', '_') AS a_class,
         replace(aliases['clump_thickness'], '-', '_') AS a_f1, replace(aliases['uniformity_cell_size'], '-', '_') AS a_f2,
         replace(aliases['uniformity_cell_shape'], '-', '_') AS a_f3, replace(aliases['marginal_adhesion'], '-', '_') AS a_f4,
         replace(aliases['single_epithelial_cell_size'], '-', '_') AS a_f5, replace(aliases['bare_nuclei'], '-', '_') AS a_f6,
         replace(aliases['bland_chromatin'], '-', '_') AS a_f7, replace(aliases['normal_nucleoli'], '-', '_') AS a_f8,
         replace(aliases['mitoses'], '-', '_') AS a_f9
  FROM entries
), firsts AS (
  SELECT record_id, file_id, received_at,
    -- the value of the first present key among the candidates (a key may be present with a null value)
    CASE WHEN len(list_filter(kv, lambda e: e.k = a_id)) > 0 THEN list_filter(kv, lambda e: e.k = a_id)[1].v
         WHEN len(list_filter(kv, lambda e: e.k = 'id')) > 0 THEN list_filter(kv, lambda e: e.k = 'id')[1].v
         WHEN len(list_filter(kv, lambda e: e.k = 'sample_code_number')) > 0 THEN list_filter(kv, lambda e: e.k = 'sample_code_number')[1].v
         WHEN len(list_filter(kv, lambda e: e.k = 'sample_id')) > 0 THEN list_filter(kv, lambda e: e.k = 'sample_id')[1].v END AS t_id,
    len(list_filter(kv, lambda e: e.k IN (a_id, 'id', 'sample_code_number', 'sample_id'))) > 0 AS has_id,
    list_transform([a_class, 'class', 'tumor_class', 'classtype', 'classtype_v1'],
                   lambda key: CASE WHEN len(list_filter(kv, lambda e: e.k = key)) > 0 THEN lower(trim(list_filter(kv, lambda e: e.k = key)[1].v, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END) AS t_classes,
    list_transform([[a_f1, 'clump_thickness'], [a_f2, 'uniformity_cell_size'], [a_f3, 'uniformity_cell_shape'],
                    [a_f4, 'marginal_adhesion'], [a_f5, 'single_epithelial_cell_size'], [a_f6, 'bare_nuclei'],
                    [a_f7, 'bland_chromatin'], [a_f8, 'normal_nucleoli'], [a_f9, 'mitoses']],
                   lambda ks: CASE WHEN len(list_filter(kv, lambda e: e.k = ks[1])) > 0 THEN list_filter(kv, lambda e: e.k = ks[1])[1].v
                              WHEN len(list_filter(kv, lambda e: e.k = ks[2])) > 0 THEN list_filter(kv, lambda e: e.k = ks[2])[1].v END) AS t_features
  FROM lookups
), typed AS (
  SELECT record_id, file_id, received_at,
    CASE WHEN regexp_full_match(trim(t_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(t_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38, 10))) AS BIGINT) END AS id,
    list_transform(t_features, lambda x: CASE
         WHEN regexp_full_match(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND trunc(TRY_CAST(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38, 10))) BETWEEN 1 AND 10
         THEN CAST(trunc(TRY_CAST(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38, 10))) AS INTEGER) END) AS f,
    list_filter(list_transform(t_classes, lambda c: CASE WHEN c = 'benign' THEN 2 WHEN c = 'malignant' THEN 4
         WHEN regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(c AS DOUBLE) IN (2, 4)
         THEN CAST(TRY_CAST(c AS DOUBLE) AS INTEGER) END), lambda x: x IS NOT NULL)[1] AS label
  FROM firsts
), record_samples AS (
  SELECT record_id, file_id, received_at, id, f[1] AS clump_thickness, f[2] AS uniformity_cell_size,
         f[3] AS uniformity_cell_shape, f[4] AS marginal_adhesion, f[5] AS single_epithelial_cell_size,
         f[6] AS bare_nuclei, f[7] AS bland_chromatin, f[8] AS normal_nucleoli, f[9] AS mitoses, label
  FROM typed
  WHERE id IS NOT NULL AND label IS NOT NULL AND len(list_filter(f, lambda x: x IS NULL)) = 0
)
