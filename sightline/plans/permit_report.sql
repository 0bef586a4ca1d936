-- Yearly permit report: totals, sum of site maxima, visits and sites per target species.
WITH r AS (SELECT * FROM @_report_rows),
per_visit AS (
  SELECT scheme, life_stage, location, visit_id, species_id, common_name, is_target_species,
         sum(count) AS vt FROM r GROUP BY ALL
),
per_site AS (
  SELECT scheme, life_stage, species_id, common_name, is_target_species, location,
         sum(vt) AS st, max(vt) AS sm, count(*) AS nv FROM per_visit GROUP BY ALL
)
SELECT scheme, life_stage, species_id, common_name, CAST(sum(st) AS DOUBLE) AS total,
       CAST(sum(sm) AS DOUBLE) AS sum_site_max, CAST(sum(nv) AS BIGINT) AS n_visits, count(*) AS n_sites
FROM per_site WHERE is_target_species
GROUP BY scheme, life_stage, species_id, common_name
HAVING sum(st) > 0
