-- Active main sites counted in [2025-01-01, 2026-01-01), their visit dates, and sites never visited.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
v AS (SELECT sm.main_site_id, v.start_date FROM visits v JOIN site_main sm ON v.site_id = sm.site_id
      WHERE v.validation_status IS NULL OR v.validation_status <> -1),
inp AS (SELECT main_site_id, string_agg(DISTINCT strftime(start_date, '%Y-%m-%d'), ', '
                                        ORDER BY strftime(start_date, '%Y-%m-%d')) AS dates
        FROM v WHERE start_date >= DATE '2025-01-01' AND start_date < DATE '2026-01-01' GROUP BY 1),
anyv AS (SELECT DISTINCT main_site_id FROM v)
SELECT s.site_id, sc.name AS scheme, s.name AS location, i.dates IS NOT NULL AS counted, i.dates,
       a.main_site_id IS NULL AS never_visited
FROM sites s LEFT JOIN schemes sc USING (scheme_id)
LEFT JOIN inp i ON i.main_site_id = s.site_id LEFT JOIN anyv a ON a.main_site_id = s.site_id
WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)
