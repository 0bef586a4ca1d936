-- Distinct visits per scheme and year in the count table.
SELECT scheme, year, count(DISTINCT visit_id) AS n_visits FROM @counts_extract GROUP BY ALL
