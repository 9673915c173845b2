WITH @resolved_lines, kinds AS (
  SELECT c.canonical,
         CASE WHEN c.miss THEN 'missing'
              WHEN c.canonical = 'class' AND c.v IS NOT NULL THEN 'ok'
              WHEN c.canonical = 'class' AND c.plain THEN 'out_of_range'
              WHEN c.canonical = 'class' THEN 'unparsable'
              WHEN c.canonical = 'id' AND c.v IS NULL THEN 'unparsable'
              WHEN c.canonical = 'id' THEN 'ok'
              WHEN NOT c.plain THEN 'unparsable'
              WHEN c.v IS NULL THEN 'out_of_range'
              ELSE 'ok' END AS kind
  FROM cell_values c JOIN line_values l USING (file_id, line_no)
  WHERE NOT l.blank
)
SELECT canonical, kind, CAST(count(*) AS BIGINT) AS cells FROM kinds GROUP BY canonical, kind
