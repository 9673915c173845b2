WITH @usable, ranked AS (
  SELECT f.fold, u.sample_id,
         row_number() OVER (PARTITION BY f.fold ORDER BY CAST(('0x' || substr(md5('42:' || CAST(f.fold AS VARCHAR) || ':' || CAST(u.sample_id AS VARCHAR)), 1, 15)) AS BIGINT), u.sample_id) - 1 AS rnk,
         count(*) OVER (PARTITION BY f.fold) AS n
  FROM usable u, (SELECT range AS fold FROM range(1, 11)) f
)
SELECT CAST(fold AS BIGINT) AS fold, sample_id, CASE WHEN rnk < floor(n * 0.3) THEN 'test' ELSE 'train' END AS role,
       CAST(1 AS BIGINT) AS weight
FROM ranked
