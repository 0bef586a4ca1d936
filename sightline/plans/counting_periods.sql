-- Counting periods of 2025 from tasks, else work packages, else hand-kept metadata.
WITH used AS (SELECT DISTINCT scheme_id, protocol FROM visits WHERE start_date >= DATE '2018-01-01'),
named AS (
  SELECT *, CASE WHEN scheme_id IN (SELECT scheme_id FROM scheme_metadata WHERE generation = 2) THEN start_date END AS opening
  FROM @tasks_extract WHERE year = 2025 AND protocol IS NOT NULL
), planned AS (
  SELECT scheme_id, protocol, row_number() OVER (PARTITION BY scheme_id, protocol ORDER BY opening) AS generation,
         min(start_date) AS s, max(end_date) AS e
  FROM named GROUP BY scheme_id, protocol, opening
), latest AS (
  SELECT scheme_id, min(start_date) AS s, max(end_date) AS e
  FROM (SELECT *, max(year(start_date)) OVER (PARTITION BY scheme_id) AS top FROM work_plans WHERE kind = 'package')
  WHERE year(start_date) = top GROUP BY 1
), packaged AS (
  SELECT l.scheme_id, u.protocol, 1 AS generation, l.s, l.e FROM latest l JOIN used u USING (scheme_id)
  WHERE l.scheme_id NOT IN (SELECT scheme_id FROM planned)
)
SELECT scheme_id, protocol, CAST(generation AS INTEGER) AS generation, s AS period_start, e AS period_end, 'tasks' AS source FROM planned
UNION ALL SELECT *, 'work package' FROM packaged
UNION ALL SELECT m.scheme_id, m.protocol, m.generation, CAST(try_strptime(m.season_start, '%d/%m/%Y') AS DATE),
                 CAST(try_strptime(m.season_end, '%d/%m/%Y') AS DATE), 'metadata'
FROM scheme_metadata m JOIN used u ON u.scheme_id = m.scheme_id AND u.protocol = m.protocol
WHERE m.scheme_id NOT IN (SELECT scheme_id FROM packaged)
  AND NOT EXISTS (SELECT 1 FROM planned p WHERE p.scheme_id = m.scheme_id AND p.protocol = m.protocol)
