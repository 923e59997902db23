WITH active AS (
    SELECT patient_id AS id, app_time AS seen FROM appointment UNION ALL SELECT patient_id, invoice_date FROM invoice
    UNION ALL SELECT chart_id, create_time FROM report
),
gone AS (
    SELECT person_id AS id FROM patient
    WHERE person_id IN (SELECT id FROM active) AND person_id NOT IN (SELECT id FROM active WHERE seen >= DATE '2021-07-01' AND id IS NOT NULL)
),
busy AS (SELECT person_id AS id FROM staff UNION SELECT sender FROM mail UNION SELECT reciever FROM mail),
row_of AS (
    SELECT 'person' AS table_name, person_id IN (FROM gone) AND NOT EXISTS (SELECT 1 FROM busy WHERE id = person_id) AS archived FROM person
    UNION ALL SELECT 'patient', person_id IN (FROM gone) FROM patient
    UNION ALL SELECT 'appointment', patient_id IN (FROM gone) FROM appointment
    UNION ALL SELECT 'medical_chart', chart_id IN (FROM gone) FROM medical_chart
    UNION ALL SELECT 'report', chart_id IN (FROM gone) FROM report
    UNION ALL SELECT 'invoice', patient_id IN (FROM gone) FROM invoice
    UNION ALL SELECT 'payment', inv_id IN (SELECT inv_id FROM invoice WHERE patient_id IN (FROM gone)) FROM payment
)
SELECT table_name, count(*) FILTER (archived IS NOT TRUE) AS rows_kept, count(*) FILTER (archived) AS rows_archived FROM row_of GROUP BY 1
