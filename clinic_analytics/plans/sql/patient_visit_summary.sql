-- Per patient: first visit, last past visit, past and upcoming counts, distinct doctors.
SELECT patient_id, min(app_time) AS first_visit,
       max(app_time) FILTER (WHERE app_time < DATE '$as_of') AS last_visit,
       count(DISTINCT app_id) FILTER (WHERE app_time < DATE '$as_of') AS visits,
       count(DISTINCT app_id) FILTER (WHERE app_time >= DATE '$as_of') AS upcoming,
       count(DISTINCT doctor_id) AS doctors
FROM appointment WHERE patient_id IS NOT NULL GROUP BY 1
