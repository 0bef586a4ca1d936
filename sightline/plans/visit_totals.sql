-- Totals per visit, section, species, life stage and activity for visits meant for analysis.
SELECT c.visit_id, c.scheme, c.location, c.sublocation, c.year, c.species_id, c.life_stage, c.activity,
       CAST(coalesce(sum(CASE WHEN c.count <> 999 THEN c.count END), 0) AS BIGINT) AS total,
       count(*) AS n_records
FROM @counts_extract c JOIN visits v ON c.visit_id = v.visit_id
WHERE v.for_analysis AND (v.validation_status IS NULL OR v.validation_status <> -1)
  AND c.species_id IS NOT NULL
GROUP BY ALL
