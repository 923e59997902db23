WITH held AS (
    SELECT person_id, 'doctor' AS role, descrip FROM doctor_qualifications UNION ALL SELECT person_id, 'nurse', descrip FROM nurse_qualifications
),
labelled AS (SELECT DISTINCT person_id, role, lower(trim(regexp_replace(descrip, '[\s\x{85}\p{Z}]+', ' ', 'g'))) AS label FROM held)
SELECT s.person_id, s.role, count(label)::INT AS qualifications, coalesce(list(label ORDER BY label) FILTER (label IS NOT NULL), []) AS labels
FROM (SELECT DISTINCT person_id, role FROM staff WHERE role IN ('doctor', 'nurse')) s
LEFT JOIN labelled l ON l.person_id = s.person_id AND l.role = s.role AND label <> '' GROUP BY 1, 2
