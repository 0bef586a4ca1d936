-- Sample covariates in long form, with scheme, protocol and visit.
SELECT f.sample_id, s.visit_id, sc.name AS scheme, v.protocol, f.attribute AS covariate, f.value, f.unit
FROM field_values f JOIN samples s ON s.sample_id = f.sample_id JOIN visits v ON v.visit_id = s.visit_id
LEFT JOIN schemes sc ON sc.scheme_id = v.scheme_id
WHERE f.kind = 'sample'
