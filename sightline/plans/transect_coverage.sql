-- Per main site: sections, active sections and whether one of them is a line.
SELECT m.site_id, sc.name AS scheme, m.name AS location, count(c.site_id) AS n_sections,
       count(c.site_id) FILTER (WHERE c.is_active) AS n_active,
       coalesce(bool_or(regexp_matches(upper(trim(c.geom_wkt)), '^(MULTI)?LINESTRING')), false) AS has_transect,
       coalesce(m.is_active AND m.is_sample, false)
         AND NOT coalesce(bool_or(regexp_matches(upper(trim(c.geom_wkt)), '^(MULTI)?LINESTRING')), false)
         AS lacks_transect
FROM sites m LEFT JOIN schemes sc ON m.scheme_id = sc.scheme_id
LEFT JOIN sites c ON c.parent_id = m.site_id
WHERE m.parent_id IS NULL OR m.parent_id = -1
GROUP BY m.site_id, sc.name, m.name, m.is_active, m.is_sample
