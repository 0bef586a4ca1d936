-- Named tasks at a site of their work package's scheme.
SELECT k.plan_id AS task_id, s.scheme_id, sc.name AS scheme, w.name AS work_package, s.name AS location, k.name AS task,
       k.protocol, k.start_date, k.end_date, CAST(year(k.start_date) AS INTEGER) AS year
FROM work_plans k JOIN work_plans w ON w.kind = 'package' AND w.plan_id = k.parent_id
JOIN sites s ON s.site_id = k.site_id AND s.scheme_id = w.scheme_id
LEFT JOIN schemes sc ON sc.scheme_id = s.scheme_id
WHERE k.kind = 'task' AND trim(k.name) <> ''
