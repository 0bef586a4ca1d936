-- Observations naming a species on non-rejected nest-tube visits.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
)
SELECT o.observation_id, v.visit_id, sc.name AS scheme, m.location, v.start_date AS date,
       o.species_id, o.count_type, o.abundance_code, o.number_min AS count
FROM observations o
JOIN samples sa ON o.sample_id = sa.sample_id
JOIN visits v ON sa.visit_id = v.visit_id
LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
LEFT JOIN site_main m ON v.site_id = m.site_id
WHERE o.species_id IS NOT NULL AND v.protocol = 'nest tube count'
  AND (v.validation_status IS NULL OR v.validation_status <> -1)
