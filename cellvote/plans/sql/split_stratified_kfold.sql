WITH @usable, ranked AS (
  SELECT sample_id, label,
         row_number() OVER (PARTITION BY label ORDER BY CAST(('0x' || substr(md5('42:0:' || CAST(sample_id AS VARCHAR)), 1, 15)) AS BIGINT), sample_id) - 1 AS rnk,
         count(*) OVER (PARTITION BY label) AS m
  FROM usable
)
SELECT CAST(1 + CASE WHEN rnk < (m % 5) * (m // 5 + 1) THEN rnk // (m // 5 + 1)
                     ELSE (m % 5) + (rnk - (m % 5) * (m // 5 + 1)) // (m // 5) END AS BIGINT) AS fold,
       sample_id, 'test' AS role, CAST(1 AS BIGINT) AS weight
FROM ranked
