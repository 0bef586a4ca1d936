-- Total count per scheme and target species since 2016.
SELECT scheme, species_id, common_name,
       CAST(coalesce(sum(CASE WHEN count <> 999 THEN count END), 0) AS BIGINT) AS total, count(*) AS n_records
FROM @counts_extract WHERE year >= 2016 AND is_target_species GROUP BY ALL
