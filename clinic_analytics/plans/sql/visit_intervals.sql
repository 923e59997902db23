-- Each appointment with the previous one of the same patient.
WITH a AS (SELECT DISTINCT app_id, patient_id, app_time FROM appointment WHERE patient_id IS NOT NULL)
SELECT app_id, patient_id, app_time,
       lag(app_id) OVER w AS prev_app_id,
       epoch(app_time - lag(app_time) OVER w) / 86400.0 AS gap_days
FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY app_time, app_id)
