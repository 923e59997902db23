-- Bookings and distinct patients per receptionist and month.
SELECT rec_id, date_trunc('month', app_time)::DATE AS month, count(DISTINCT app_id) AS bookings,
       count(DISTINCT patient_id) AS patients
FROM appointment WHERE rec_id IS NOT NULL GROUP BY 1, 2
