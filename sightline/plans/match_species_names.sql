-- Delivered name pairs linked to the species list after text repair.
WITH pairs AS (SELECT common_name, scientific_name, count(*) AS n_rows FROM sightings GROUP BY ALL),
rep AS (SELECT *,
          lower(regexp_replace(regexp_replace(trim(replace(scientific_name, 'Ã©', 'é')), '\s+', ' ', 'g'), '\s+s\.l\.$', '')) AS sci,
          lower(regexp_replace(regexp_replace(trim(replace(common_name, 'Ã©', 'é')), '\s+', ' ', 'g'), '\s+s\.l\.$', '')) AS com
        FROM pairs),
bs AS (SELECT lower(scientific_name) AS k, min(species_id) AS id FROM species GROUP BY 1),
bc AS (SELECT lower(common_name) AS k, min(species_id) AS id FROM species GROUP BY 1)
SELECT r.common_name, r.scientific_name, coalesce(bs.id, bc.id) AS species_id,
       CASE WHEN bs.id IS NOT NULL THEN 'scientific' WHEN bc.id IS NOT NULL THEN 'common' END AS how, r.n_rows
FROM rep r LEFT JOIN bs ON r.sci = bs.k LEFT JOIN bc ON r.com = bc.k
