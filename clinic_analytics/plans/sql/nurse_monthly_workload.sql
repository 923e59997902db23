-- Appointments, distinct patients and distinct doctors per nurse and month.
SELECT nurse_id, date_trunc('month', app_time)::DATE AS month, count(DISTINCT app_id) AS appointments,
       count(DISTINCT patient_id) AS patients, count(DISTINCT doctor_id) AS doctors
FROM appointment
WHERE nurse_id IN (SELECT person_id FROM staff WHERE role = 'nurse')
GROUP BY 1, 2
