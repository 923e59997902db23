-- All appointments of each patient on the day of that patient's latest appointment.
WITH last AS (
  SELECT patient_id, max(app_time)::DATE AS day
  FROM appointment WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT DISTINCT a.app_id, a.patient_id, a.app_time, a.doctor_id, a.nurse_id
FROM appointment a JOIN last l ON a.patient_id = l.patient_id AND a.app_time::DATE = l.day
WHERE a.app_id IS NOT NULL
