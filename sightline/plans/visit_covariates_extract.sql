-- Visit covariates in long form, values as delivered; rows of unknown visits dropped.
SELECT vv.visit_id, sc.name AS scheme, v.protocol, vv.attribute AS covariate, vv.value, vv.unit
FROM visit_values vv
JOIN visits v ON vv.visit_id = v.visit_id
LEFT JOIN schemes sc ON v.scheme_id = sc.scheme_id
