-- Per person and scheme: active main sites as lead and as interested backup.
WITH s AS (SELECT s.site_id, s.name, s.claimant_id, sc.name AS scheme FROM sites s JOIN schemes sc USING (scheme_id)
           WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)),
r AS (
  SELECT claimant_id AS person_id, scheme, site_id, name, 'lead' AS role FROM s WHERE claimant_id IS NOT NULL
  UNION ALL
  SELECT b.person_id, s.scheme, s.site_id, s.name, 'backup' FROM site_backups b JOIN s ON b.site_id = s.site_id
  WHERE b.interested
)
SELECT p.person_id, r.scheme, p.first_name, p.last_name, p.email,
       string_agg(DISTINCT CASE WHEN role = 'lead' THEN r.name END, ', ' ORDER BY CASE WHEN role = 'lead' THEN r.name END) AS lead_sites,
       string_agg(DISTINCT CASE WHEN role = 'backup' THEN r.name END, ', ' ORDER BY CASE WHEN role = 'backup' THEN r.name END) AS backup_sites,
       count(DISTINCT r.site_id) AS n_sites
FROM r JOIN persons p ON r.person_id = p.person_id
WHERE p.first_name IS NOT NULL AND trim(p.first_name) <> '' AND p.email IS NOT NULL AND trim(p.email) <> ''
GROUP BY p.person_id, r.scheme, p.first_name, p.last_name, p.email
