-- Appointments per calendar day with the trailing seven-day mean.
WITH daily AS (
  SELECT app_time::DATE AS day, count(DISTINCT app_id) AS n FROM appointment GROUP BY 1
), cal AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series((SELECT min(day) FROM daily)::TIMESTAMP, (SELECT max(day) FROM daily)::TIMESTAMP, INTERVAL 1 DAY) t(d)
), filled AS (
  SELECT c.day, coalesce(d.n, 0) AS appointments FROM cal c LEFT JOIN daily d USING (day)
)
SELECT day, appointments,
       sum(appointments) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled
