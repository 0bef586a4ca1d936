-- Length and first and last vertex of every LINESTRING site.
WITH t AS (
  SELECT s.site_id, sc.name AS scheme, s.name,
         string_split(regexp_extract(s.geom_wkt, '\(([^)]*)\)', 1), ',') AS pts
  FROM sites s LEFT JOIN schemes sc USING (scheme_id)
  WHERE regexp_matches(upper(trim(s.geom_wkt)), '^LINESTRING\s*\(')
),
xy AS (
  SELECT site_id, i, CAST(string_split(trim(regexp_replace(pts[i], '\s+', ' ', 'g')), ' ')[1] AS DOUBLE) AS x,
         CAST(string_split(trim(regexp_replace(pts[i], '\s+', ' ', 'g')), ' ')[2] AS DOUBLE) AS y
  FROM t, range(1, len(pts) + 1) r(i)
),
seg AS (SELECT site_id, sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)) AS d, i, x, y,
               max(i) OVER (PARTITION BY site_id) AS n
        FROM xy WINDOW w AS (PARTITION BY site_id ORDER BY i))
SELECT t.site_id, t.scheme, t.name, round_even(coalesce(sum(d), 0), 1) AS length_m,
       max(x) FILTER (WHERE i = 1) AS start_x, max(y) FILTER (WHERE i = 1) AS start_y,
       max(x) FILTER (WHERE i = n) AS end_x, max(y) FILTER (WHERE i = n) AS end_y
FROM t JOIN seg USING (site_id) GROUP BY t.site_id, t.scheme, t.name
