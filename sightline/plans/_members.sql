-- (person_id, scheme_id) for claimants, backups and observers of visits.
SELECT claimant_id AS person_id, scheme_id FROM sites WHERE claimant_id IS NOT NULL
UNION
SELECT b.person_id, s.scheme_id FROM site_backups b JOIN sites s ON b.site_id = s.site_id
UNION
SELECT person_id, scheme_id FROM visits WHERE person_id IS NOT NULL
UNION
SELECT p, scheme_id FROM (SELECT unnest(co_observer_ids) AS p, scheme_id FROM visits) WHERE p IS NOT NULL
