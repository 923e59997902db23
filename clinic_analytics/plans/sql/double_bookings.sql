-- (doctor, start time) pairs holding two or more different appointments.
SELECT doctor_id, app_time, count(DISTINCT app_id) AS appointments, count(DISTINCT patient_id) AS patients
FROM appointment WHERE doctor_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT app_id) >= 2
