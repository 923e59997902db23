-- Appointments and distinct patients per home state and year.
WITH s AS (SELECT person_id, address, string_split(address, ', ') AS parts FROM person),
st AS (
  SELECT person_id, CASE WHEN address IS NOT NULL AND len(parts) >= 3 AND regexp_full_match(parts[len(parts)], '[A-Z]{2} [0-9]{5}')
                         THEN substr(parts[len(parts)], 1, 2) END AS state
  FROM s
), a AS (SELECT DISTINCT app_id, patient_id, app_time FROM appointment WHERE patient_id IS NOT NULL)
SELECT st.state, CAST(year(a.app_time) AS INTEGER) AS year, count(*) AS appointments, count(DISTINCT a.patient_id) AS patients
FROM a LEFT JOIN st ON st.person_id = a.patient_id GROUP BY 1, 2
