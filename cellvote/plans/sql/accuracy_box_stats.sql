WITH @fold_metrics, q AS (
  SELECT run_id, k, avg(accuracy) AS mean, quantile_cont(accuracy, 0.5) AS median, stddev_pop(accuracy) AS std,
         quantile_cont(accuracy, 0.25) AS q1, quantile_cont(accuracy, 0.75) AS q3
  FROM fm GROUP BY run_id, k
)
SELECT q.run_id, q.k, q.mean, q.median, q.std, q.q1, q.q3,
       min(f.accuracy) FILTER (WHERE f.accuracy >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(f.accuracy) FILTER (WHERE f.accuracy <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE f.accuracy < q.q1 - 1.5 * (q.q3 - q.q1)
                              OR f.accuracy > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN fm f USING (run_id, k)
GROUP BY q.run_id, q.k, q.mean, q.median, q.std, q.q1, q.q3
