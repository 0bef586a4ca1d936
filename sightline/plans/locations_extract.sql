-- One row per site with scheme, level, selection type, region and claimant.
SELECT s.site_id, sc.name AS scheme, s.name, s.parent_id,
       CASE WHEN s.parent_id IS NULL OR s.parent_id = -1 THEN 'main' ELSE 'sub' END AS level,
       sc.scheme_type,
       CASE WHEN sc.scheme_type = 'catch-up' THEN 'catch-up'
            WHEN s.is_sample THEN 'sampled' WHEN NOT s.is_sample THEN 'optional' END AS selection_type,
       s.region, s.is_active, s.is_sample,
       p.first_name AS claimant_first_name, p.last_name AS claimant_last_name, s.geom_wkt
FROM sites s
LEFT JOIN schemes sc ON s.scheme_id = sc.scheme_id
LEFT JOIN persons p ON s.claimant_id = p.person_id
