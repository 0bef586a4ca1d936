-- GPS tracks of non-rejected visits with vertex count and planar length.
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.name ELSE s.name END AS location
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
t AS (
  SELECT v.visit_id, sc.name AS scheme, m.location, v.start_date AS date, v.track_wkt,
         string_split(regexp_extract(v.track_wkt, '\(([^)]*)\)', 1), ',') AS pts
  FROM visits v
  JOIN schemes sc ON v.scheme_id = sc.scheme_id
  LEFT JOIN site_main m ON v.site_id = m.site_id
  WHERE v.track_wkt IS NOT NULL AND (v.validation_status IS NULL OR v.validation_status <> -1)
),
xy AS (
  SELECT visit_id, i,
         CAST(string_split(trim(pts[i]), ' ')[1] AS DOUBLE) AS x,
         CAST(string_split(trim(pts[i]), ' ')[2] AS DOUBLE) AS y
  FROM t, range(1, len(pts) + 1) r(i)
),
seg AS (
  SELECT visit_id, sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)) AS d
  FROM xy WINDOW w AS (PARTITION BY visit_id ORDER BY i)
)
SELECT t.visit_id, t.scheme, t.location, t.date, CAST(len(t.pts) AS INTEGER) AS n_vertices,
       (SELECT coalesce(sum(d), 0) FROM seg WHERE seg.visit_id = t.visit_id) AS length_m, t.track_wkt
FROM t
