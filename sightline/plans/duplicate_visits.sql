-- Visits that repeat another visit's scheme, main site, date and lead observer.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
v AS (SELECT v.visit_id, v.scheme_id, sm.main_site_id, v.start_date, v.person_id
      FROM visits v LEFT JOIN site_main sm ON v.site_id = sm.site_id),
g AS (SELECT *, count(*) OVER (PARTITION BY scheme_id, main_site_id, start_date, person_id) AS n_in_group FROM v)
SELECT * FROM g WHERE n_in_group > 1
