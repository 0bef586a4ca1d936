-- Per person, scheme and role: visits and first and last year; members without visits kept.
WITH pairs AS (
  SELECT DISTINCT visit_id, role, person_id FROM (
    SELECT visit_id, 'lead' AS role, person_id FROM visits
    UNION ALL SELECT visit_id, 'co', unnest(co_observer_ids) FROM visits) WHERE person_id IS NOT NULL
),
act AS (
  SELECT pr.person_id, v.scheme_id, pr.role, count(*) AS n_visits,
         CAST(min(year(v.start_date)) AS INTEGER) AS first_year, CAST(max(year(v.start_date)) AS INTEGER) AS last_year
  FROM pairs pr JOIN visits v ON pr.visit_id = v.visit_id GROUP BY ALL
),
rows AS (
  SELECT * FROM act
  UNION ALL
  SELECT m.person_id, m.scheme_id, NULL, 0, NULL, NULL FROM @_members m
  WHERE NOT EXISTS (SELECT 1 FROM act a WHERE a.person_id = m.person_id AND a.scheme_id = m.scheme_id)
)
SELECT r.person_id, sc.name AS scheme, r.role, CAST(r.n_visits AS BIGINT) AS n_visits, r.first_year, r.last_year
FROM rows r LEFT JOIN schemes sc ON r.scheme_id = sc.scheme_id
