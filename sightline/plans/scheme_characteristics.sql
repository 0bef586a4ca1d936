-- Hand-kept metadata per sampled flag, with counting periods and numbers of main sites.
WITH mains AS (
  SELECT scheme_id, is_sample, count(*) FILTER (WHERE is_active) AS n_active, count(*) AS n_sites,
         count(*) FILTER (WHERE is_sample OR NOT is_active) AS n_historic
  FROM sites WHERE parent_id IS NULL OR parent_id = -1 GROUP BY ALL
)
SELECT m.scheme_id, m.protocol, m.generation, s.is_sample, m.selection, m.cycle_years, m.visits_per_season, m.start_year,
       m.priority, p.period_start, p.period_end, coalesce(s.n_active, 0) AS n_active, coalesce(s.n_sites, 0) AS n_sites,
       coalesce(s.n_historic, 0) AS n_historic
FROM scheme_metadata m LEFT JOIN mains s ON s.scheme_id = m.scheme_id
LEFT JOIN @counting_periods p ON p.scheme_id = m.scheme_id AND p.protocol = m.protocol AND p.generation = m.generation
