-- One row per record id: largest count, then latest delivery, then smallest date, x, y and name.
WITH h AS (SELECT * FROM @harmonise_sightings),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY count DESC NULLS LAST, delivered DESC NULLS LAST,
                                   date ASC NULLS LAST, x ASC NULLS LAST, y ASC NULLS LAST,
                                   scientific_name ASC NULLS LAST, scheme_id ASC NULLS LAST,
                                   common_name ASC NULLS LAST, abundance_code ASC NULLS LAST,
                                   observer ASC NULLS LAST, status_class ASC NULLS LAST) AS k,
             count(*) OVER (PARTITION BY record_id) AS n_copies FROM h)
SELECT record_id, scheme_id, scientific_name, date, x, y, count, delivered, n_copies FROM r WHERE k = 1
