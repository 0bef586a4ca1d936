-- Sections with parent name, parent claim status and line flag; orphans dropped.
SELECT s.site_id, s.name, s.parent_id, p.name AS parent_name,
       p.claimant_id IS NOT NULL AS parent_claimed,
       CASE WHEN s.geom_wkt IS NULL THEN NULL
            ELSE starts_with(upper(trim(s.geom_wkt)), 'LINESTRING')
                 OR starts_with(upper(trim(s.geom_wkt)), 'MULTILINESTRING') END AS is_line,
       s.is_active
FROM sites s JOIN sites p ON s.parent_id = p.site_id
WHERE s.parent_id IS NOT NULL AND s.parent_id <> -1
