WITH s AS (
  SELECT run_id, k, fold, score, count_if(label = 4) AS pos, count_if(label <> 4) AS neg
  FROM scored_cases WHERE score IS NOT NULL GROUP BY run_id, k, fold, score
), a AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id, k, fold ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
         sum(pos) OVER (PARTITION BY run_id, k, fold) AS p_all, sum(neg) OVER (PARTITION BY run_id, k, fold) AS n_all
  FROM s
)
SELECT run_id, k, fold,
       CASE WHEN max(p_all) = 0 OR max(n_all) = 0 THEN 0.5
            ELSE sum(neg * (pos_above + pos / 2.0)) / (max(p_all)::DOUBLE * max(n_all)) END AS auc
FROM a GROUP BY run_id, k, fold
