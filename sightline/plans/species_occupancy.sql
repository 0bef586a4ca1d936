-- Per scheme, year and species: total and share of surveyed sites and sections with the species.
WITH r AS (SELECT * FROM @counts_extract WHERE year >= 2016),
d AS (SELECT scheme, year, count(DISTINCT location) AS nl, count(DISTINCT sublocation) AS ns FROM r GROUP BY ALL),
s AS (
  SELECT scheme, year, species_id,
         CAST(coalesce(sum(CASE WHEN count <> 999 THEN count END), 0) AS BIGINT) AS total,
         count(DISTINCT location) AS l, count(DISTINCT sublocation) AS sl
  FROM r WHERE species_id IS NOT NULL GROUP BY ALL
)
SELECT s.scheme, s.year, s.species_id, s.total,
       round_even(s.l / d.nl, 3) AS site_share,
       CASE WHEN d.ns > 0 THEN round_even(s.sl / d.ns, 3) END AS section_share
FROM s JOIN d USING (scheme, year)
