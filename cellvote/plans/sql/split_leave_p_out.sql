WITH @usable, n AS (
  SELECT count(*) AS n FROM usable
), folds AS (
  SELECT range AS fold FROM range(1, 101), n WHERE range <= n.n * (n.n - 1) / 2
), ranked AS (
  SELECT f.fold, u.sample_id,
         row_number() OVER (PARTITION BY f.fold ORDER BY CAST(('0x' || substr(md5('42:' || CAST(f.fold AS VARCHAR) || ':' || CAST(u.sample_id AS VARCHAR)), 1, 15)) AS BIGINT), u.sample_id) AS r
  FROM usable u, folds f
)
SELECT CAST(fold AS BIGINT) AS fold, sample_id, 'test' AS role, CAST(1 AS BIGINT) AS weight FROM ranked WHERE r <= 2
