-- Appointments and distinct patients per canonical room and month.
WITH r AS (
  SELECT app_id, patient_id, app_time,
    regexp_replace(lower(regexp_replace(room, '^\s+|\s+$', '', 'g')), '^(room|rm)\s*', '') AS base
  FROM appointment
), c AS (
  SELECT app_id, patient_id, app_time,
    CASE WHEN base IN ('er', 'e.r.', 'emergency') THEN 'ER' WHEN base = '' THEN NULL ELSE base END AS room
  FROM r
)
SELECT room, date_trunc('month', app_time)::DATE AS month, count(DISTINCT app_id) AS appointments,
       count(DISTINCT patient_id) AS patients
FROM c WHERE room IS NOT NULL GROUP BY 1, 2
