-- Shared appointments and first and last time per (doctor, nurse).
SELECT doctor_id, nurse_id, count(DISTINCT app_id) AS appointments, min(app_time) AS first_time, max(app_time) AS last_time
FROM appointment WHERE doctor_id IS NOT NULL AND nurse_id IS NOT NULL GROUP BY 1, 2
