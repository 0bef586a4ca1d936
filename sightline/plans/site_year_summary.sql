-- Per site, year and species: total, largest record, visits of the site and year, mean per visit.
WITH c AS (SELECT * FROM @counts_extract),
nv AS (SELECT scheme, location, year, count(DISTINCT visit_id) AS n_visits FROM c GROUP BY ALL),
s AS (SELECT scheme, location, year, species_id, CAST(sum(count) AS BIGINT) AS total, max(count) AS max_record
      FROM c WHERE species_id IS NOT NULL AND count IS NOT NULL AND count <> 999 GROUP BY ALL)
SELECT s.scheme, s.location, s.year, s.species_id, s.total, s.max_record, nv.n_visits,
       round_even(s.total / nv.n_visits, 2) AS mean_per_visit
FROM s JOIN nv USING (scheme, location, year)
