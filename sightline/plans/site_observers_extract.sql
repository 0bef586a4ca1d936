-- Lead (claimant) and distinct backup observers per site with contact fields.
WITH s AS (SELECT s.*, sc.name AS scheme FROM sites s LEFT JOIN schemes sc USING (scheme_id)),
r AS (
  SELECT scheme, name AS location, site_id, 'lead' AS role, claimant_id AS person_id,
         CAST(NULL AS BOOLEAN) AS interested, is_sample, is_active, updated
  FROM s WHERE claimant_id IS NOT NULL
  UNION ALL
  SELECT s.scheme, s.name, b.site_id, 'backup', b.person_id, b.interested, s.is_sample, s.is_active, b.updated
  FROM (SELECT DISTINCT * FROM site_backups) b JOIN s ON b.site_id = s.site_id
)
SELECT r.scheme, r.location, r.site_id, r.role, r.person_id, p.first_name, p.last_name, p.email,
       p.is_staff, r.interested, r.is_sample, r.is_active, r.updated
FROM r LEFT JOIN persons p ON r.person_id = p.person_id
