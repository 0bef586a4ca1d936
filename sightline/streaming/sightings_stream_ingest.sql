-- The streamed ingest ends with the harmonised delivery, every distinct valid row once.
SELECT record_id, scheme_id, scientific_name, date, x, y, count, status_class, delivered FROM @harmonise_sightings
