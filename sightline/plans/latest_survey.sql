-- Latest year with visits of every active main site and its visits per status label.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
vv AS (
  SELECT sm.main_site_id, CAST(year(v.start_date) AS INTEGER) AS year,
         CASE v.status WHEN 1 THEN 'per protocol' WHEN -1 THEN 'bad weather'
              WHEN -2 THEN 'method not followed' WHEN -3 THEN 'site inaccessible'
              WHEN -4 THEN 'site unsuitable' ELSE 'unknown' END AS visit_status
  FROM visits v JOIN site_main sm ON v.site_id = sm.site_id
),
latest AS (SELECT main_site_id, max(year) AS latest_year FROM vv GROUP BY 1),
a AS (SELECT s.site_id, sc.name AS scheme, s.name AS location FROM sites s LEFT JOIN schemes sc USING (scheme_id)
      WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1))
SELECT a.site_id, a.scheme, a.location, l.latest_year, vv.visit_status, count(vv.main_site_id) AS n_visits
FROM a JOIN latest l ON l.main_site_id = a.site_id
JOIN vv ON vv.main_site_id = a.site_id AND vv.year = l.latest_year
GROUP BY ALL
UNION ALL
SELECT a.site_id, a.scheme, a.location, NULL, NULL, NULL FROM a
WHERE a.site_id NOT IN (SELECT main_site_id FROM latest)
