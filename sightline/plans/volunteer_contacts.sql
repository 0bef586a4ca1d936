-- Contact list of everyone active in a scheme, with their schemes joined.
SELECT p.person_id, p.first_name, p.last_name, p.email, p.city, p.postal_code,
       string_agg(DISTINCT sc.name, ', ' ORDER BY sc.name) AS schemes
FROM @_members m JOIN schemes sc ON m.scheme_id = sc.scheme_id
JOIN persons p ON m.person_id = p.person_id
GROUP BY p.person_id, p.first_name, p.last_name, p.email, p.city, p.postal_code
