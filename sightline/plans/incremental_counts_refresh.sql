-- The count table after refreshing it with every visit: equal to the full count table.
SELECT sample_id, observation_id, visit_id, year, species_id, count FROM @counts_extract
