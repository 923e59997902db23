WITH held AS (
    SELECT person_id, 'doctor' AS role, descrip FROM doctor_qualifications UNION ALL SELECT person_id, 'nurse', descrip FROM nurse_qualifications
),
holder AS (
    SELECT DISTINCT person_id, role, lower(trim(regexp_replace(descrip, '[\s\x{85}\p{Z}]+', ' ', 'g'))) AS label
    FROM held WHERE (person_id, role) IN (SELECT person_id, role FROM staff)
)
SELECT label AS qualification, count(DISTINCT h.person_id) FILTER (role = 'doctor') AS doctors,
    count(DISTINCT h.person_id) FILTER (role = 'nurse') AS nurses, count(DISTINCT a.app_id) AS appointments
FROM holder h LEFT JOIN (
    SELECT app_id, 'doctor' AS part, doctor_id AS attendee FROM appointment UNION ALL SELECT app_id, 'nurse', nurse_id FROM appointment
) a ON a.attendee = h.person_id AND a.part = h.role
WHERE label <> '' GROUP BY 1
