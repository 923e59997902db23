WITH visit AS (
    SELECT DISTINCT app_id, doctor_id, app_time::DATE AS day
    FROM appointment WHERE doctor_id IS NOT NULL AND app_time < DATE '$as_of'
),
calendar AS (
    SELECT doctor_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM visit GROUP BY 1
),
load AS (
    SELECT c.doctor_id, c.day, count(v.app_id) AS n
    FROM calendar c LEFT JOIN visit v ON v.doctor_id = c.doctor_id AND v.day = c.day GROUP BY 1, 2
),
compared AS (
    SELECT a.doctor_id, a.day, a.n, avg(b.n) AS usual
    FROM load a JOIN load b ON b.doctor_id = a.doctor_id AND b.day <> a.day AND (b.day - a.day) % 7 = 0 AND abs(b.day - a.day) <= 84
    GROUP BY 1, 2, 3
)
SELECT doctor_id, day, n AS appointments, usual FROM compared
WHERE abs(n - usual) > CASE WHEN usual < 1 THEN 4 ELSE 4 * sqrt(usual) END
