WITH @resolved_lines
SELECT lower(t) AS class_text, CAST(max(v) AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS lines
FROM cell_values WHERE canonical = 'class' GROUP BY lower(t)
