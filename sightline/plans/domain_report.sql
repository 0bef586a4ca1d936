-- Per scheme, region of the main site and species: total, visit-stage pairs and sites.
SELECT r.scheme, s.region AS domain, r.species_id, r.common_name, r.is_target_species,
       CAST(sum(r.count) AS DOUBLE) AS total,
       count(DISTINCT (r.visit_id, r.life_stage)) AS n_visit_stages,
       count(DISTINCT r.main_site_id) AS n_sites
FROM @_report_rows r LEFT JOIN sites s ON r.main_site_id = s.site_id
GROUP BY ALL
