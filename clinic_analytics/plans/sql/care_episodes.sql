-- Episodes of care separated by more than thirty days without a visit.
WITH a AS (SELECT DISTINCT app_id, patient_id, app_time, doctor_id FROM appointment WHERE patient_id IS NOT NULL),
s AS (
  SELECT *, CASE WHEN lag(app_time) OVER w IS NULL OR app_time - lag(app_time) OVER w > INTERVAL 30 DAY THEN 1 ELSE 0 END AS start
  FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY app_time, app_id)
), e AS (
  SELECT *, CAST(sum(start) OVER (PARTITION BY patient_id ORDER BY app_time, app_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode FROM s
)
SELECT patient_id, episode, min(app_time) AS start_time, max(app_time) AS end_time, count(*) AS visits,
       count(DISTINCT doctor_id) AS doctors
FROM e GROUP BY 1, 2
