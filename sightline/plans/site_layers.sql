-- All main sites and the sections under them as one layer.
WITH s AS (SELECT s.*, sc.name AS scheme FROM sites s LEFT JOIN schemes sc USING (scheme_id)),
mains AS (SELECT * FROM s WHERE parent_id IS NULL OR parent_id = -1)
SELECT site_id, 'main' AS level, site_id AS main_site_id, scheme, name, geom_wkt FROM mains
UNION ALL
SELECT s.site_id, 'sub', s.parent_id, s.scheme, s.name, s.geom_wkt
FROM s WHERE s.parent_id IN (SELECT site_id FROM mains)
