-- Appointments and distinct doctors by weekday (1 = Monday) and hour.
SELECT CAST(isodow(app_time) AS INTEGER) AS weekday, CAST(hour(app_time) AS INTEGER) AS hour,
       count(DISTINCT app_id) AS appointments, count(DISTINCT doctor_id) AS doctors
FROM appointment GROUP BY 1, 2
