-- Sampled active main sites where no year of 2023-2025 reached three target visits, with contact.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
per_year AS (
  SELECT sm.main_site_id, year(v.start_date) AS year, count(*) AS n
  FROM visits v JOIN site_main sm ON v.site_id = sm.site_id
  WHERE v.for_targets AND (v.validation_status IS NULL OR v.validation_status <> -1)
    AND year(v.start_date) BETWEEN 2023 AND 2025
  GROUP BY ALL
),
best AS (SELECT main_site_id, max(n) AS best FROM per_year GROUP BY 1)
SELECT s.site_id, sc.name AS scheme, s.name AS location, s.region, coalesce(b.best, 0) AS best,
       p.first_name, p.last_name, p.email
FROM sites s LEFT JOIN schemes sc USING (scheme_id) JOIN persons p ON s.claimant_id = p.person_id
LEFT JOIN best b ON b.main_site_id = s.site_id
WHERE s.is_active AND s.is_sample AND (s.parent_id IS NULL OR s.parent_id = -1) AND coalesce(b.best, 0) < 3
