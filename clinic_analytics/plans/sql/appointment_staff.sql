-- Each appointment with the person rows of its doctor or nurse (OR join).
SELECT DISTINCT a.app_id, p.person_id, p.name, p.surname
FROM appointment a, person p
WHERE a.app_id IS NOT NULL AND (p.person_id = a.doctor_id OR p.person_id = a.nurse_id)
