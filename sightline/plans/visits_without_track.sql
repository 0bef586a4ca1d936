-- Non-rejected visits without a GPS track whose lead observer has an outside portal account.
SELECT v.visit_id, sc.name AS scheme, v.start_date AS date, v.person_id, p.outside_account
FROM visits v JOIN persons p ON v.person_id = p.person_id LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
WHERE v.track_wkt IS NULL AND (v.validation_status IS NULL OR v.validation_status <> -1)
  AND p.outside_account IS NOT NULL AND trim(p.outside_account) <> ''
