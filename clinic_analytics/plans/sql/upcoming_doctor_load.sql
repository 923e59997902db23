-- Booked appointments per doctor and day from the report date on.
SELECT doctor_id, app_time::DATE AS day, count(DISTINCT app_id) AS booked, min(app_time) AS first_time
FROM appointment WHERE doctor_id IS NOT NULL AND app_time >= DATE '$as_of' GROUP BY 1, 2
