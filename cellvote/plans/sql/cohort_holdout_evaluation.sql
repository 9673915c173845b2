WITH @baseline, scored AS (
  SELECT cohort, label, CASE WHEN pos >= 2 THEN 4 ELSE 2 END AS prediction, pos / 3.0 AS score FROM votes
), counts AS (
  SELECT cohort,
         CAST(count(*) FILTER (WHERE label <> 4 AND prediction <> 4) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE label <> 4 AND prediction = 4) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 4 AND prediction <> 4) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 4 AND prediction = 4) AS BIGINT) AS tp
  FROM scored GROUP BY cohort
), pairs AS (
  SELECT n.cohort, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
  FROM scored n JOIN scored p ON p.cohort = n.cohort AND p.label = 4 AND n.label <> 4
  GROUP BY n.cohort
), rates AS (
  SELECT c.*, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS sensitivity,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS specificity,
         CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN 0.5 ELSE coalesce(u.u, 0) / ((tp + fn) * (tn + fp)) END AS auc
  FROM counts c LEFT JOIN pairs u USING (cohort)
)
SELECT cohort, tn, fp, fn, tp, accuracy, 1 - accuracy AS error_rate, sensitivity, specificity,
       sqrt(sensitivity * specificity) AS geometric_mean, auc
FROM rates
