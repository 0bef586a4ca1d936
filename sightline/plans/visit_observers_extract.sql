-- Lead and co-observers per visit, one row per visit, role and person.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
pairs AS (
  SELECT DISTINCT visit_id, role, person_id FROM (
    SELECT visit_id, 'lead' AS role, person_id FROM visits
    UNION ALL
    SELECT visit_id, 'co', unnest(co_observer_ids) FROM visits
  ) WHERE person_id IS NOT NULL
)
SELECT pr.visit_id, pr.role, pr.person_id, p.first_name || ' ' || p.last_name AS observer,
       sc.name AS scheme, m.location, v.start_date AS date, CAST(year(v.start_date) AS INTEGER) AS year,
       v.for_targets
FROM pairs pr JOIN visits v ON pr.visit_id = v.visit_id
LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
LEFT JOIN site_main m ON v.site_id = m.site_id
LEFT JOIN persons p ON pr.person_id = p.person_id
