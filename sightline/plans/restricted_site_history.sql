-- Active main sites without a region: selection type, years surveyed, protocols and sections.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
v AS (SELECT sm.main_site_id, year(v.start_date) AS year, v.protocol FROM visits v
      JOIN site_main sm ON v.site_id = sm.site_id WHERE v.validation_status IS NULL OR v.validation_status <> -1),
hist AS (SELECT main_site_id, string_agg(DISTINCT CAST(year AS VARCHAR), ', ' ORDER BY CAST(year AS VARCHAR)) AS years,
                string_agg(DISTINCT protocol, ', ' ORDER BY protocol) AS protocols FROM v GROUP BY 1),
secs AS (SELECT parent_id, count(*) AS n FROM sites GROUP BY 1)
SELECT s.site_id, sc.name AS scheme, s.name AS location,
       CASE WHEN sc.scheme_type = 'catch-up' THEN 'catch-up'
            WHEN s.is_sample THEN 'sampled' WHEN NOT s.is_sample THEN 'optional' END AS selection_type,
       h.years, h.protocols, coalesce(n.n, 0) AS n_sections
FROM sites s LEFT JOIN schemes sc USING (scheme_id) LEFT JOIN hist h ON h.main_site_id = s.site_id
LEFT JOIN secs n ON n.parent_id = s.site_id
WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1) AND s.region IS NULL
