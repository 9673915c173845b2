SELECT run_id, k,
       CAST(count_if(label <> 4 AND prediction <> 4) AS BIGINT) AS tn, CAST(count_if(label <> 4 AND prediction = 4) AS BIGINT) AS fp,
       CAST(count_if(label = 4 AND prediction <> 4) AS BIGINT) AS fn, CAST(count_if(label = 4 AND prediction = 4) AS BIGINT) AS tp,
       count_if((label = 4) = (prediction = 4)) / count(*) AS accuracy
FROM scored_cases GROUP BY run_id, k
