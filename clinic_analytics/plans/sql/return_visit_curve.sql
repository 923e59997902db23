WITH visit AS (
    SELECT DISTINCT patient_id, app_time::DATE AS day
    FROM appointment WHERE patient_id IS NOT NULL AND app_time < DATE '$as_of'
),
first AS (SELECT patient_id, min(day) AS day FROM visit GROUP BY 1),
wait AS (
    SELECT f.patient_id, min(v.day) - f.day AS back, DATE '$as_of' - f.day - 1 AS observed
    FROM first f LEFT JOIN visit v ON v.patient_id = f.patient_id AND v.day > f.day GROUP BY f.patient_id, f.day
),
risk AS (
    SELECT n.days, count(*) AS at_risk, count(*) FILTER (back = n.days) AS returned
    FROM (SELECT DISTINCT back AS days FROM wait WHERE back IS NOT NULL) n JOIN wait ON coalesce(back, observed) >= n.days GROUP BY 1
)
SELECT a.days::INT AS days, a.at_risk, a.returned, 1 - product(1 - b.returned / b.at_risk) AS share_back
FROM risk a JOIN risk b ON b.days <= a.days GROUP BY 1, 2, 3
