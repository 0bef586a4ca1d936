-- Animal count table: every observation, or one row per empty sample, of non-rejected visits.
WITH site_main AS (
  SELECT s.site_id,
         CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location,
         CASE WHEN p.site_id IS NOT NULL THEN s.name END AS sublocation
  FROM sites s
  LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
pairs AS (SELECT scheme_id, species_id, bool_or(is_primary) AS is_primary
          FROM scheme_species GROUP BY ALL)
SELECT sa.sample_id, o.observation_id, v.visit_id, sc.species_group, sc.name AS scheme, v.protocol,
       m.location, m.sublocation, CAST(year(v.start_date) AS INTEGER) AS year, v.start_date AS date,
       sa.not_counted, o.species_id, sp.common_name, sp.scientific_name,
       CASE WHEN o.species_id IS NOT NULL THEN coalesce(pr.is_primary, false) END AS is_target_species,
       o.activity,
       CASE WHEN sc.species_group = 'dragonflies' AND o.life_stage = 'adult' THEN 'imago'
            ELSE o.life_stage END AS life_stage,
       o.sex, o.number_min AS count, o.count_type,
       CASE WHEN o.x IS NOT NULL AND o.y IS NOT NULL THEN o.x END AS x,
       CASE WHEN o.x IS NOT NULL AND o.y IS NOT NULL THEN o.y END AS y
FROM samples sa
JOIN visits v ON sa.visit_id = v.visit_id
JOIN schemes sc ON v.scheme_id = sc.scheme_id
LEFT JOIN site_main m ON v.site_id = m.site_id
LEFT JOIN observations o ON o.sample_id = sa.sample_id
LEFT JOIN species sp ON o.species_id = sp.species_id
LEFT JOIN pairs pr ON pr.scheme_id = v.scheme_id AND pr.species_id = o.species_id
WHERE (v.validation_status IS NULL OR v.validation_status <> -1)
  AND sc.species_group <> 'plants'
  AND sa.notes IS NOT NULL AND lower(trim(sa.notes)) <> 'dummy sample'
