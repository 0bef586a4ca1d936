-- Each non-staff observer's field days in their busiest year, and over all years.
WITH pairs AS (
  SELECT DISTINCT visit_id, person_id FROM (
    SELECT visit_id, person_id FROM visits
    UNION ALL SELECT visit_id, unnest(co_observer_ids) FROM visits) WHERE person_id IS NOT NULL
),
d AS (
  SELECT pr.person_id, v.start_date, CAST(year(v.start_date) AS INTEGER) AS year, sc.name AS scheme
  FROM pairs pr JOIN visits v ON pr.visit_id = v.visit_id LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
  LEFT JOIN persons p ON pr.person_id = p.person_id
  WHERE year(v.start_date) >= 2016 AND NOT coalesce(p.is_staff, false)
),
per_year AS (SELECT person_id, year, count(DISTINCT start_date) AS n_days,
                    string_agg(DISTINCT scheme, ', ' ORDER BY scheme) AS schemes FROM d GROUP BY ALL),
tot AS (SELECT person_id, count(DISTINCT start_date) AS total FROM d GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY n_days DESC, year DESC) AS k FROM per_year)
SELECT b.person_id, b.year AS busiest_year, b.n_days, b.schemes, t.total AS person_days_total
FROM best b JOIN tot t USING (person_id) WHERE k = 1
