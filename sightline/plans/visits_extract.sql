-- One row per visit, filed under its main site, with status label and lead observer.
WITH site_main AS (
  SELECT s.site_id,
         CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location,
         CASE WHEN p.site_id IS NOT NULL THEN s.name END AS sublocation
  FROM sites s
  LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
)
SELECT v.visit_id, sc.species_group, sc.name AS scheme, v.protocol, m.location, m.sublocation,
       CAST(year(v.start_date) AS INTEGER) AS year, v.start_date AS date,
       CAST(dayofyear(v.start_date) AS INTEGER) AS day_of_year,
       CASE v.status WHEN 1 THEN 'per protocol' WHEN -1 THEN 'bad weather'
            WHEN -2 THEN 'method not followed' WHEN -3 THEN 'site inaccessible'
            WHEN -4 THEN 'site unsuitable' END AS visit_status,
       v.validation_status, v.for_targets, v.for_analysis,
       p.first_name || ' ' || p.last_name AS lead_observer,
       regexp_replace(v.notes, '[\r\n]+', ' ', 'g') AS notes
FROM visits v
LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
LEFT JOIN site_main m ON v.site_id = m.site_id
LEFT JOIN persons p ON v.person_id = p.person_id
