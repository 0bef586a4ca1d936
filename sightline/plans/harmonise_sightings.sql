-- A raw sightings delivery in one typed schema; rows without a position or date left out.
WITH d AS (SELECT DISTINCT * FROM sightings),
sk AS (SELECT lower(name) AS k, min(scheme_id) AS scheme_id FROM schemes GROUP BY 1),
t AS (
  SELECT d.*, sk.scheme_id, string_split(trim(d.date_text), ' ')[1] AS dt,
         TRY_CAST(replace(trim(d.x_text), ',', '.') AS DOUBLE) AS x,
         TRY_CAST(replace(trim(d.y_text), ',', '.') AS DOUBLE) AS y,
         TRY_CAST(replace(trim(d.count_text), ',', '.') AS DOUBLE) AS c
  FROM d LEFT JOIN sk ON lower(trim(d.scheme)) = sk.k
),
typed AS (
  SELECT t.*,
         CASE WHEN regexp_matches(dt, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(dt AS DATE)
              WHEN regexp_matches(dt, '^\d{1,2}/\d{1,2}/\d{4}$') THEN TRY_CAST(
                split_part(dt, '/', 3) || '-' || lpad(split_part(dt, '/', 2), 2, '0') || '-'
                || lpad(split_part(dt, '/', 1), 2, '0') AS DATE)
              WHEN regexp_matches(dt, '^\d{2}-\d{2}-\d{4}$') THEN TRY_CAST(
                split_part(dt, '-', 3) || '-' || split_part(dt, '-', 2) || '-' || split_part(dt, '-', 1) AS DATE)
              WHEN regexp_matches(dt, '^\d{4}$') THEN TRY_CAST(dt || '-01-01' AS DATE) END AS date
  FROM t
)
SELECT record_id, scheme_id, trim(common_name) AS common_name, trim(scientific_name) AS scientific_name, date,
       x, y, CAST(trunc(c) AS BIGINT) AS count, abundance_code, observer,
       CASE WHEN starts_with(lower(trim(status)), 'approved') THEN 'approved'
            WHEN starts_with(lower(trim(status)), 'rejected') THEN 'rejected' ELSE 'unassessed' END AS status_class,
       delivered
FROM typed WHERE x IS NOT NULL AND y IS NOT NULL AND date IS NOT NULL
