-- Active schemes and their target species per species group.
WITH active AS (SELECT DISTINCT scheme_id FROM sites WHERE is_active AND (parent_id IS NULL OR parent_id = -1)),
s AS (SELECT sc.* FROM schemes sc JOIN active USING (scheme_id))
SELECT s.species_group, count(DISTINCT s.scheme_id) AS n_schemes,
       count(DISTINCT CASE WHEN ss.is_primary THEN ss.species_id END) AS n_target_species,
       count(DISTINCT CASE WHEN s.scheme_type = 'catch-up' THEN s.scheme_id END) AS n_catch_up
FROM s LEFT JOIN scheme_species ss ON ss.scheme_id = s.scheme_id
GROUP BY s.species_group
