-- Appointments and distinct patients per year, age band at the visit and sex.
WITH a AS (
  SELECT DISTINCT a.app_id, a.patient_id, a.app_time::DATE AS day, p.date_of_birth AS dob,
         lower(regexp_replace(p.sex, '^\s+|\s+$', '', 'g')) AS sex
  FROM appointment a JOIN person p ON p.person_id = a.patient_id
), g AS (
  SELECT *, year(day) - year(dob) - CASE WHEN strftime(day, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS age FROM a
)
SELECT CAST(year(day) AS INTEGER) AS year,
       CASE WHEN age < 0 THEN 'invalid' WHEN age <= 17 THEN '0-17' WHEN age <= 39 THEN '18-39'
            WHEN age <= 64 THEN '40-64' ELSE '65+' END AS band,
       sex, count(*) AS appointments, count(DISTINCT patient_id) AS patients
FROM g GROUP BY 1, 2, 3
