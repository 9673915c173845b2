WITH c AS (
  SELECT run_id, k,
         count_if(label <> 4 AND prediction <> 4) AS tn, count_if(label <> 4 AND prediction = 4) AS fp,
         count_if(label = 4 AND prediction <> 4) AS fn, count_if(label = 4 AND prediction = 4) AS tp
  FROM scored_cases GROUP BY run_id, k
)
SELECT run_id, k, 2 AS actual, 2 AS predicted, CAST(tn AS BIGINT) AS count FROM c
UNION ALL SELECT run_id, k, 2, 4, CAST(fp AS BIGINT) FROM c
UNION ALL SELECT run_id, k, 4, 2, CAST(fn AS BIGINT) FROM c
UNION ALL SELECT run_id, k, 4, 4, CAST(tp AS BIGINT) FROM c
