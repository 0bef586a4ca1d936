-- Monitoring targets with 2025 replaced by the new delivery.
SELECT scheme_id, year, cycle_years, TRY_CAST(replace(target, ',', '.') AS DOUBLE) AS target, unit,
       TRY_CAST(replace(cycle_target, ',', '.') AS DOUBLE) AS cycle_target
FROM work_plans
WHERE (kind = 'target' AND year IS DISTINCT FROM 2025) OR (kind = 'new target' AND year = 2025)
