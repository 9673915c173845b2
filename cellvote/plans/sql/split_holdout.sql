WITH @usable, ranked AS (
  SELECT sample_id, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:1:' || CAST(sample_id AS VARCHAR)), 1, 15)) AS BIGINT), sample_id) - 1 AS rnk,
         count(*) OVER () AS n
  FROM usable
)
SELECT CAST(1 AS BIGINT) AS fold, sample_id, CASE WHEN rnk < floor(n * 0.3) THEN 'test' ELSE 'train' END AS role,
       CAST(1 AS BIGINT) AS weight
FROM ranked
