-- Patients of each first-visit month seen again n months later.
WITH pm AS (
  SELECT DISTINCT patient_id, date_trunc('month', app_time)::DATE AS month FROM appointment WHERE patient_id IS NOT NULL
), f AS (SELECT patient_id, min(month) AS cohort FROM pm GROUP BY 1),
c AS (
  SELECT cohort, CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS months_after,
         count(*) AS patients
  FROM pm JOIN f USING (patient_id) GROUP BY 1, 2
)
SELECT c.cohort, c.months_after, c.patients, s.patients AS cohort_size
FROM c JOIN c s ON s.cohort = c.cohort AND s.months_after = 0
