-- Visit number within scheme, protocol, main site and year by date, ties sharing their mean rank.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
v AS (SELECT v.visit_id, v.scheme_id, v.protocol, sm.main_site_id, CAST(year(v.start_date) AS INTEGER) AS year,
             v.start_date FROM visits v LEFT JOIN site_main sm ON v.site_id = sm.site_id)
SELECT visit_id, main_site_id, year,
       CAST(rank() OVER w + (count(*) OVER (PARTITION BY scheme_id, protocol, main_site_id, year, start_date) - 1) / 2.0
            AS DOUBLE) AS visit_index
FROM v WINDOW w AS (PARTITION BY scheme_id, protocol, main_site_id, year ORDER BY start_date)
