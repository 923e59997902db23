-- Per month, first-time and returning patients.
WITH pm AS (
  SELECT DISTINCT patient_id, date_trunc('month', app_time)::DATE AS month FROM appointment WHERE patient_id IS NOT NULL
), f AS (SELECT patient_id, min(month) AS first_month FROM pm GROUP BY 1)
SELECT month, count(*) FILTER (WHERE month = first_month) AS new_patients,
       count(*) FILTER (WHERE month > first_month) AS returning_patients
FROM pm JOIN f USING (patient_id) GROUP BY month
