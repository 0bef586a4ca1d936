-- Per visit, species and life stage: total with located records replacing unlocated ones.
WITH r AS (SELECT *, (x IS NOT NULL AND y IS NOT NULL) AS located FROM @counts_extract
           WHERE species_id IS NOT NULL AND count IS NOT NULL AND count <> 999),
v AS (SELECT visit_id, bool_or(located) AS used_points FROM r GROUP BY visit_id)
SELECT r.visit_id, r.species_id, r.life_stage, CAST(sum(r.count) AS BIGINT) AS total, v.used_points
FROM r JOIN v USING (visit_id)
WHERE r.located OR NOT v.used_points
GROUP BY ALL
