-- Appointments, distinct patients and emergency-room share per doctor and month.
WITH r AS (
  SELECT DISTINCT app_id, doctor_id, patient_id, app_time,
    regexp_replace(lower(regexp_replace(room, '^\s+|\s+$', '', 'g')), '^(room|rm)\s*', '') AS base
  FROM appointment WHERE doctor_id IN (SELECT person_id FROM staff WHERE role = 'doctor')
)
SELECT doctor_id, date_trunc('month', app_time)::DATE AS month, count(*) AS appointments,
       count(DISTINCT patient_id) AS patients,
       avg(CASE WHEN base IN ('er', 'e.r.', 'emergency') THEN 1.0 ELSE 0.0 END) AS share_er
FROM r GROUP BY 1, 2
