-- Per scheme and visit day: non-rejected visits and the individuals counted on them.
WITH per_visit AS (
  SELECT sa.visit_id, sum(o.number_min) AS individuals
  FROM observations o JOIN samples sa ON o.sample_id = sa.sample_id
  WHERE o.number_min IS NOT NULL AND o.number_min <> 999
  GROUP BY sa.visit_id
)
SELECT v.scheme_id, v.start_date AS date, count(*) AS n_visits,
       CAST(coalesce(sum(p.individuals), 0) AS BIGINT) AS individuals
FROM visits v LEFT JOIN per_visit p ON v.visit_id = p.visit_id
WHERE v.validation_status IS NULL OR v.validation_status <> -1
GROUP BY ALL
