-- Eggs per observation of non-rejected egg-count visits, with the numbers noted for plant, stem and bud.
WITH site_main AS (
  SELECT s.site_id, coalesce(p.name, s.name) AS location, CASE WHEN p.site_id IS NOT NULL THEN s.name END AS sublocation
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
), noted AS (
  SELECT observation_id,
         string_agg(DISTINCT trim(value), '; ' ORDER BY trim(value)) FILTER (WHERE attribute_id = 43) AS plant,
         string_agg(DISTINCT trim(value), '; ' ORDER BY trim(value)) FILTER (WHERE attribute_id IN (44, 66)) AS stem,
         string_agg(DISTINCT trim(value), '; ' ORDER BY trim(value)) FILTER (WHERE attribute_id IN (45, 67)) AS bud
  FROM field_values WHERE kind = 'observation' AND regexp_full_match(trim(value), '[0-9]+') GROUP BY 1
)
SELECT o.observation_id, v.visit_id, sc.name AS scheme, m.location, m.sublocation, v.start_date AS date, o.species_id,
       sp.common_name, n.plant, n.stem, n.bud, o.number_min AS n_eggs
FROM observations o JOIN samples sa ON o.sample_id = sa.sample_id JOIN visits v ON sa.visit_id = v.visit_id
LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id LEFT JOIN site_main m ON v.site_id = m.site_id
LEFT JOIN species sp ON o.species_id = sp.species_id LEFT JOIN noted n ON n.observation_id = o.observation_id
WHERE v.protocol = 'egg count' AND (v.validation_status IS NULL OR v.validation_status <> -1)
