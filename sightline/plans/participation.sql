-- Distinct observers, scheme-site pairs and visits per scheme and year, and per year.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
v AS (SELECT v.*, sc.name AS scheme, sm.main_site_id, CAST(year(v.start_date) AS INTEGER) AS year
      FROM visits v LEFT JOIN schemes sc USING (scheme_id) LEFT JOIN site_main sm ON v.site_id = sm.site_id
      WHERE v.validation_status IS NULL OR v.validation_status <> -1),
obs AS (SELECT visit_id, p AS person_id FROM (
          SELECT visit_id, person_id AS p FROM v UNION ALL SELECT visit_id, unnest(co_observer_ids) FROM v)
        WHERE p IS NOT NULL)
SELECT v.scheme, v.year, count(DISTINCT o.person_id) AS n_observers,
       count(DISTINCT (v.scheme, v.main_site_id)) AS n_site_pairs, count(DISTINCT v.visit_id) AS n_visits
FROM v LEFT JOIN obs o ON o.visit_id = v.visit_id GROUP BY v.scheme, v.year
UNION ALL
SELECT NULL, v.year, count(DISTINCT o.person_id), count(DISTINCT (v.scheme, v.main_site_id)),
       count(DISTINCT v.visit_id)
FROM v LEFT JOIN obs o ON o.visit_id = v.visit_id GROUP BY v.year
