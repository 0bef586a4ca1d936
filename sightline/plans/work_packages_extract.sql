-- Work packages with the days of year of their period and the sites they cover.
WITH covered AS (
  SELECT p.parent_id, count(DISTINCT s.site_id) AS n_sites, coalesce(string_agg(DISTINCT s.name, ', ' ORDER BY s.name), '') AS sites
  FROM work_plans p LEFT JOIN sites s USING (site_id) WHERE p.kind = 'site' GROUP BY 1
)
SELECT w.plan_id AS work_package_id, sc.name AS scheme, w.name AS work_package, w.start_date, w.end_date,
       dayofyear(w.start_date) AS first_doy, dayofyear(w.end_date) AS last_doy,
       dayofyear(w.start_date + CAST(floor((w.end_date - w.start_date) / 2) AS INTEGER)) AS middle_doy,
       coalesce(c.n_sites, 0) AS n_sites, c.sites
FROM work_plans w LEFT JOIN schemes sc ON sc.scheme_id = w.scheme_id LEFT JOIN covered c ON c.parent_id = w.plan_id
WHERE w.kind = 'package'
