-- (room, start time) pairs used by two or more different doctors.
WITH r AS (
  SELECT app_id, doctor_id, app_time,
    regexp_replace(lower(regexp_replace(room, '^\s+|\s+$', '', 'g')), '^(room|rm)\s*', '') AS base
  FROM appointment
), c AS (
  SELECT app_id, doctor_id, app_time,
    CASE WHEN base IN ('er', 'e.r.', 'emergency') THEN 'ER' WHEN base = '' THEN NULL ELSE base END AS room
  FROM r
)
SELECT room, app_time, count(DISTINCT doctor_id) AS doctors, count(DISTINCT app_id) AS appointments
FROM c WHERE room IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT doctor_id) >= 2
