-- Dated remarks on existing sites.
SELECT sc.name AS scheme, s.site_id, s.name AS location, CAST(f.created AS DATE) AS date, f.value AS remark
FROM field_values f JOIN sites s ON s.site_id = f.site_id LEFT JOIN schemes sc ON sc.scheme_id = s.scheme_id
WHERE f.kind = 'site'
