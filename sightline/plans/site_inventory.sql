-- Active main sites per scheme, sampled and extra side by side.
SELECT sc.name AS scheme, count(*) FILTER (WHERE s.is_sample) AS n_sampled,
       count(*) FILTER (WHERE NOT coalesce(s.is_sample, false)) AS n_extra, count(*) AS n_total
FROM sites s LEFT JOIN schemes sc USING (scheme_id)
WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)
GROUP BY sc.name
