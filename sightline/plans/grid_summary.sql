-- Per species and 1 km square: distinct points, approved records and positive records.
SELECT scientific_name, CAST(floor(x / 1000) AS BIGINT) AS cell_x, CAST(floor(y / 1000) AS BIGINT) AS cell_y,
       count(DISTINCT (x, y)) AS n_points, count(*) FILTER (WHERE status_class = 'approved') AS n_approved,
       count(*) FILTER (WHERE count > 0) AS positive_records
FROM @harmonise_sightings GROUP BY ALL
