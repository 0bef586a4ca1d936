-- Sites created or edited since the snapshot taken at 2024-01-01.
SELECT site_id,
       CASE WHEN created >= TIMESTAMP '2024-01-01' THEN 'new' ELSE 'changed' END AS change, updated
FROM sites
WHERE created >= TIMESTAMP '2024-01-01' OR updated >= TIMESTAMP '2024-01-01'
