-- Notes written per doctor and month, distinct charts and mean note length.
SELECT doctor_id, date_trunc('month', create_time)::DATE AS month, count(*) AS notes,
       count(DISTINCT chart_id) AS charts, avg(length(results_of_consultation)) AS avg_length
FROM report
WHERE doctor_id IN (SELECT person_id FROM staff WHERE role = 'doctor')
GROUP BY 1, 2
