-- Animal counts and plant estimates of 2024 with the permit report's drops.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
animals AS (
  SELECT c.visit_id, c.location, c.scheme, c.life_stage, c.species_id, c.common_name, c.is_target_species,
         CAST(c.count AS DOUBLE) AS count, c.count_type
  FROM @counts_extract c WHERE c.year = 2024
),
plants AS (
  SELECT p.visit_id, p.location, p.scheme,
         CASE WHEN p.protocol LIKE '%(area)%' THEN 'patch' ELSE 'individual' END AS life_stage,
         p.species_id, p.common_name, p.is_target_species,
         (p.class_max - p.class_min) / 2.0 AS count, CAST(NULL AS VARCHAR) AS count_type
  FROM @plant_counts_extract p
  WHERE year(p.date) = 2024 AND (p.validation_status IS NULL OR p.validation_status <> -1)
),
r AS (SELECT * FROM animals UNION ALL SELECT * FROM plants)
SELECT r.visit_id, sm.main_site_id, r.location, r.scheme,
       CASE WHEN lower(r.common_name) LIKE '%dormouse%' THEN 'nest' ELSE r.life_stage END AS life_stage,
       r.species_id, r.common_name, r.is_target_species, r.count
FROM r JOIN visits v ON r.visit_id = v.visit_id JOIN site_main sm ON v.site_id = sm.site_id
WHERE r.life_stage IS NOT NULL AND r.life_stage <> ''
  AND (r.count_type IS NULL OR r.count_type <> 'maximum')
  AND r.count IS NOT NULL AND r.count <> 999 AND r.species_id IS NOT NULL
