-- Counts of scheme 101's non-rejected visits; empty visits and samples keep one row.
WITH site_main AS (
  SELECT s.site_id,
         CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location,
         CASE WHEN p.site_id IS NOT NULL THEN s.name END AS sublocation
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
)
SELECT v.visit_id, sa.sample_id, o.observation_id, m.location, m.sublocation, v.start_date AS date,
       o.species_id, sp.common_name, o.life_stage, o.number_min AS count
FROM visits v
LEFT JOIN site_main m ON v.site_id = m.site_id
LEFT JOIN samples sa ON sa.visit_id = v.visit_id
LEFT JOIN observations o ON o.sample_id = sa.sample_id
LEFT JOIN species sp ON o.species_id = sp.species_id
WHERE v.scheme_id = 101 AND (v.validation_status IS NULL OR v.validation_status <> -1)
