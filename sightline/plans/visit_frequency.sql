-- Main sites per scheme and year visited once, twice, or three or more times.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
per_site AS (
  SELECT sc.name AS scheme, CAST(year(v.start_date) AS INTEGER) AS year, sm.main_site_id, count(*) AS n
  FROM visits v LEFT JOIN schemes sc USING (scheme_id) LEFT JOIN site_main sm ON v.site_id = sm.site_id
  WHERE v.validation_status IS NULL OR v.validation_status <> -1
  GROUP BY ALL
)
SELECT scheme, year, CASE WHEN n >= 3 THEN '3+' ELSE CAST(n AS VARCHAR) END AS visit_class, count(*) AS n_sites
FROM per_site GROUP BY ALL
