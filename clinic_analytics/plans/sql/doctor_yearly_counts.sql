-- Appointments per doctor and number of calendar years before the report year.
SELECT doctor_id AS person_id, CAST(year(DATE '$as_of') - year(app_time) AS INTEGER) AS years_before,
       count(DISTINCT app_id) AS count
FROM appointment
WHERE doctor_id IN (SELECT person_id FROM staff WHERE role = 'doctor') AND app_id IS NOT NULL
GROUP BY 1, 2
