-- Monitoring targets beside the sites and visits counted for them.
WITH v AS (
  SELECT v.scheme_id, coalesce(p.site_id, s.site_id) AS site, year(v.start_date) AS year
  FROM visits v LEFT JOIN sites s ON s.site_id = v.site_id LEFT JOIN sites p ON p.site_id = s.parent_id AND s.parent_id <> -1
  WHERE v.for_targets AND (v.validation_status IS NULL OR v.validation_status <> -1)
), firsts AS (SELECT scheme_id, site, min(year) AS year FROM v WHERE site IS NOT NULL GROUP BY ALL),
r AS (
  SELECT t.*, CASE t.unit
    WHEN 'sites' THEN (SELECT count(DISTINCT site) FROM v WHERE v.scheme_id = t.scheme_id AND v.year = t.year)
    WHEN 'visits' THEN (SELECT count(*) FROM v WHERE v.scheme_id = t.scheme_id AND v.year = t.year)
    WHEN 'new sites' THEN (SELECT count(*) FROM firsts f WHERE f.scheme_id = t.scheme_id AND f.year = t.year) END AS reached
  FROM @update_targets t
)
SELECT r.scheme_id, sc.name AS scheme, r.year, r.cycle_years, r.unit, r.target, r.reached,
       CASE WHEN r.target <> 0 THEN r.reached / r.target END AS share
FROM r LEFT JOIN schemes sc ON sc.scheme_id = r.scheme_id
