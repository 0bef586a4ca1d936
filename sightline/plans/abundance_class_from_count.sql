-- Plant abundance class per delivered sighting, entered or binned from the count.
WITH h AS (SELECT h.*, sc.measure FROM @harmonise_sightings h JOIN schemes sc ON h.scheme_id = sc.scheme_id
           WHERE sc.species_group = 'plants'),
c AS (SELECT *, CASE WHEN upper(trim(abundance_code)) = '0.0' THEN '0' ELSE upper(trim(abundance_code)) END AS c0 FROM h),
d AS (SELECT *, CASE WHEN c0 = '0' AND count > 0 THEN NULL ELSE c0 END AS code FROM c)
SELECT record_id, count,
       CASE WHEN code IN ('A', 'B', 'C', 'D', 'E', 'F', '0') THEN code
            WHEN measure = 'count' OR count = 0 THEN
              CASE WHEN count IS NULL THEN NULL WHEN count <= 0 THEN '0' WHEN count <= 1 THEN 'A'
                   WHEN count <= 5 THEN 'B' WHEN count <= 25 THEN 'C' WHEN count <= 50 THEN 'D'
                   WHEN count <= 500 THEN 'E' ELSE 'F' END END AS abundance_class,
       coalesce(code IN ('A', 'B', 'C', 'D', 'E', 'F', '0'), false) AS entered
FROM d
