-- Observations per scheme, year and validation label, with their share of the scheme-year.
WITH r AS (
  SELECT sc.name AS scheme, CAST(year(v.start_date) AS INTEGER) AS year,
         CASE o.validation_status WHEN 2 THEN 'in review' WHEN 3 THEN 'in review' WHEN 4 THEN 'approved'
              WHEN 5 THEN 'rejected' WHEN 6 THEN 'cannot be judged' WHEN 7 THEN 'validated through visit'
              ELSE 'open' END AS validation
  FROM observations o JOIN samples sa ON o.sample_id = sa.sample_id JOIN visits v ON sa.visit_id = v.visit_id
  LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
),
p AS (SELECT scheme, year, validation, count(*) AS n_observations FROM r GROUP BY ALL)
SELECT *, round_even(n_observations / sum(n_observations) OVER (PARTITION BY scheme, year), 3) AS share FROM p
