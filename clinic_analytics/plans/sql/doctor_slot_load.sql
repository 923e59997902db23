-- Appointments per doctor, week of month and hour since one year before the report date.
WITH doctors AS (SELECT DISTINCT person_id FROM staff WHERE role = 'doctor'),
apps AS (
  SELECT DISTINCT app_id, doctor_id, app_time FROM appointment
  WHERE app_time >= CAST(DATE '$as_of' - INTERVAL 1 YEAR AS TIMESTAMP) AND app_id IS NOT NULL
), slots AS (
  SELECT doctor_id AS person_id, CAST((day(app_time) - 1) // 7 + 1 AS INTEGER) AS week,
         CAST(hour(app_time) AS INTEGER) AS hour, count(*) AS count
  FROM apps WHERE doctor_id IN (SELECT person_id FROM doctors)
  GROUP BY 1, 2, 3
)
SELECT s.person_id, p.name, p.surname, s.week, s.hour, s.count, CAST(s.count AS DOUBLE) / 365.0 AS avg
FROM slots s JOIN person p ON p.person_id = s.person_id
ORDER BY s.person_id, s.week, s.hour
