-- The 2025 rows of the count table, rebuilt from the source.
SELECT sample_id, observation_id, visit_id, scheme, year, species_id, count FROM @counts_extract WHERE year = 2025
