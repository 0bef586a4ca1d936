-- Plant observations with abundance class and its bounds, observer and point/track flags.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
pairs AS (SELECT scheme_id, species_id, bool_or(is_primary) AS is_primary
          FROM scheme_species GROUP BY ALL),
rows AS (
  SELECT o.*, v.visit_id AS v_id, v.scheme_id, v.protocol, v.site_id AS v_site, v.start_date,
         v.validation_status AS v_vs, v.person_id, v.track_wkt, sc.name AS scheme,
         upper(trim(o.abundance_code)) AS cls
  FROM observations o
  JOIN samples sa ON o.sample_id = sa.sample_id
  JOIN visits v ON sa.visit_id = v.visit_id
  JOIN schemes sc ON v.scheme_id = sc.scheme_id
  WHERE sc.species_group = 'plants'
)
SELECT r.observation_id, r.v_id AS visit_id, r.sample_id, r.scheme, r.protocol, m.location,
       r.start_date AS date, r.v_vs AS validation_status, r.species_id, sp.common_name,
       CASE WHEN r.species_id IS NOT NULL THEN coalesce(pr.is_primary, false) END AS is_target_species,
       r.cls AS abundance_class,
       CAST(CASE WHEN r.cls IS NULL THEN NULL WHEN r.cls = 'A' THEN 0 WHEN r.cls = 'B' THEN 1
            WHEN r.cls = 'C' THEN 5 WHEN r.cls = 'D' THEN 25 WHEN r.cls = 'E' THEN 50
            WHEN r.cls = 'F' THEN 500 WHEN r.cls = 'G' THEN 5000 ELSE 0 END AS BIGINT) AS class_min,
       CAST(CASE WHEN r.cls IS NULL THEN NULL WHEN r.cls = 'A' THEN 1 WHEN r.cls = 'B' THEN 5
            WHEN r.cls = 'C' THEN 25 WHEN r.cls = 'D' THEN 50 WHEN r.cls = 'E' THEN 500
            WHEN r.cls = 'F' THEN 5000 WHEN r.cls = 'G' THEN 10000 ELSE 0 END AS BIGINT) AS class_max,
       r.number_min AS count_min, r.number_max AS count_max, p.first_name, p.last_name,
       (r.x IS NOT NULL AND r.y IS NOT NULL) AS has_point, r.track_wkt IS NOT NULL AS has_track
FROM rows r
LEFT JOIN site_main m ON r.v_site = m.site_id
LEFT JOIN species sp ON r.species_id = sp.species_id
LEFT JOIN pairs pr ON pr.scheme_id = r.scheme_id AND pr.species_id = r.species_id
LEFT JOIN persons p ON r.person_id = p.person_id
