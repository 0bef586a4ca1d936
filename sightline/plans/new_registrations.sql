-- Registrations since 2025-01-01: changed backups and claims that are new to the previous snapshot.
WITH prev_claims AS (SELECT site_id, claimant_id AS person_id FROM sites
                     WHERE claimant_id IS NOT NULL AND updated < TIMESTAMP '2025-01-01'),
prev_backups AS (SELECT * FROM site_backups WHERE updated < TIMESTAMP '2025-01-01'),
prev_people AS (SELECT person_id FROM prev_claims UNION SELECT person_id FROM prev_backups),
r AS (
  SELECT DISTINCT site_id, person_id, 'backup' AS role, updated FROM site_backups
  WHERE updated >= TIMESTAMP '2025-01-01'
  UNION
  SELECT s.site_id, s.claimant_id, 'lead', s.updated FROM sites s
  WHERE s.claimant_id IS NOT NULL AND s.updated >= TIMESTAMP '2025-01-01'
    AND NOT EXISTS (SELECT 1 FROM prev_claims c WHERE c.site_id = s.site_id AND c.person_id = s.claimant_id)
    AND NOT EXISTS (SELECT 1 FROM prev_backups b WHERE b.site_id = s.site_id AND b.person_id = s.claimant_id
                    AND b.interested)
)
SELECT r.site_id, r.person_id, r.role, r.updated, r.person_id NOT IN (SELECT person_id FROM prev_people) AS is_new_person
FROM r
