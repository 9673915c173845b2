WITH d AS (SELECT DISTINCT ON (file_id, line_no) * FROM intake_rows),
b AS (
  SELECT file_id,
         coalesce(trim(cell_0, E' \t\n\r\f\v'), '') = '' AND coalesce(trim(cell_1, E' \t\n\r\f\v'), '') = ''
     AND coalesce(trim(cell_2, E' \t\n\r\f\v'), '') = '' AND coalesce(trim(cell_3, E' \t\n\r\f\v'), '') = ''
     AND coalesce(trim(cell_4, E' \t\n\r\f\v'), '') = '' AND coalesce(trim(cell_5, E' \t\n\r\f\v'), '') = ''
     AND coalesce(trim(cell_6, E' \t\n\r\f\v'), '') = '' AND coalesce(trim(cell_7, E' \t\n\r\f\v'), '') = ''
     AND coalesce(trim(cell_8, E' \t\n\r\f\v'), '') = '' AND coalesce(trim(cell_9, E' \t\n\r\f\v'), '') = ''
     AND coalesce(trim(cell_10, E' \t\n\r\f\v'), '') = '' AND coalesce(trim(cell_11, E' \t\n\r\f\v'), '') = ''
         AS blank
  FROM d
)
SELECT file_id, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(blank) AS BIGINT) AS blank,
       count_if(blank)::DOUBLE / count(*) AS blank_share
FROM b GROUP BY file_id
