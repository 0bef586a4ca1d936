-- Records of species 1001 made as non-target, per scheme and site.
SELECT scheme, location, count(*) AS n_records,
       CAST(coalesce(sum(CASE WHEN count <> 999 THEN count END), 0) AS BIGINT) AS total,
       min(date) AS first_date, max(date) AS last_date
FROM @counts_extract WHERE species_id = 1001 AND NOT is_target_species GROUP BY ALL
