SELECT run_id, k, fold,
       CAST(count_if(coalesce(label = 4, false) = false AND coalesce(prediction = 4, false) = false) AS BIGINT) AS tn,
       CAST(count_if(coalesce(label = 4, false) = false AND coalesce(prediction = 4, false)) AS BIGINT) AS fp,
       CAST(count_if(coalesce(label = 4, false) AND coalesce(prediction = 4, false) = false) AS BIGINT) AS fn,
       CAST(count_if(coalesce(label = 4, false) AND coalesce(prediction = 4, false)) AS BIGINT) AS tp
FROM scored_cases
GROUP BY run_id, k, fold
