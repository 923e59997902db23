-- The ten busiest doctors of each month, ties kept.
WITH c AS (
  SELECT date_trunc('month', app_time)::DATE AS month, doctor_id, count(DISTINCT app_id) AS appointments
  FROM appointment WHERE doctor_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT month, doctor_id, appointments,
         CAST(1 + (SELECT count(*) FROM c c2 WHERE c2.month = c.month AND c2.appointments > c.appointments) AS INTEGER) AS rank
  FROM c
)
SELECT * FROM r WHERE rank <= 10
