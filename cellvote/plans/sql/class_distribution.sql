WITH t AS (SELECT cohort, count(*) AS total FROM curated_samples GROUP BY cohort)
SELECT t.cohort, l.label, CAST(count(c.sample_id) AS BIGINT) AS samples, CAST(t.total AS BIGINT) AS total
FROM t CROSS JOIN (VALUES (2), (4)) AS l(label)
LEFT JOIN curated_samples c ON c.cohort = t.cohort AND c.label = l.label
GROUP BY t.cohort, l.label, t.total
