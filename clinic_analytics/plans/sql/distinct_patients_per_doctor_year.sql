-- Exact distinct patients and appointments per doctor and year.
SELECT doctor_id, CAST(year(app_time) AS INTEGER) AS year, count(DISTINCT patient_id) AS patients,
       count(DISTINCT app_id) AS appointments
FROM appointment WHERE doctor_id IS NOT NULL GROUP BY 1, 2
