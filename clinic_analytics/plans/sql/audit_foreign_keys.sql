-- Rows whose non-null reference has no parent row, for every reference.
WITH doctor AS (SELECT person_id FROM staff WHERE role = 'doctor'),
nurse AS (SELECT person_id FROM staff WHERE role = 'nurse'),
receptionist AS (SELECT person_id FROM staff WHERE role = 'receptionist')
SELECT 'patient' AS table_name, 'person_id' AS column_name, 'person' AS parent, (SELECT count(*) FROM patient c WHERE c.person_id IS NOT NULL AND c.person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)) AS violations
UNION ALL SELECT 'staff', 'person_id', 'person', (SELECT count(*) FROM staff c WHERE c.person_id IS NOT NULL AND c.person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL))
UNION ALL SELECT 'appointment', 'patient_id', 'patient', (SELECT count(*) FROM appointment c WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT person_id FROM patient WHERE person_id IS NOT NULL))
UNION ALL SELECT 'appointment', 'doctor_id', 'doctor', (SELECT count(*) FROM appointment c WHERE c.doctor_id IS NOT NULL AND c.doctor_id NOT IN (SELECT person_id FROM doctor WHERE person_id IS NOT NULL))
UNION ALL SELECT 'appointment', 'nurse_id', 'nurse', (SELECT count(*) FROM appointment c WHERE c.nurse_id IS NOT NULL AND c.nurse_id NOT IN (SELECT person_id FROM nurse WHERE person_id IS NOT NULL))
UNION ALL SELECT 'appointment', 'rec_id', 'receptionist', (SELECT count(*) FROM appointment c WHERE c.rec_id IS NOT NULL AND c.rec_id NOT IN (SELECT person_id FROM receptionist WHERE person_id IS NOT NULL))
UNION ALL SELECT 'medical_chart', 'chart_id', 'patient', (SELECT count(*) FROM medical_chart c WHERE c.chart_id IS NOT NULL AND c.chart_id NOT IN (SELECT person_id FROM patient WHERE person_id IS NOT NULL))
UNION ALL SELECT 'report', 'chart_id', 'medical_chart', (SELECT count(*) FROM report c WHERE c.chart_id IS NOT NULL AND c.chart_id NOT IN (SELECT chart_id FROM medical_chart WHERE chart_id IS NOT NULL))
UNION ALL SELECT 'report', 'doctor_id', 'doctor', (SELECT count(*) FROM report c WHERE c.doctor_id IS NOT NULL AND c.doctor_id NOT IN (SELECT person_id FROM doctor WHERE person_id IS NOT NULL))
UNION ALL SELECT 'report', 'nurse_id', 'nurse', (SELECT count(*) FROM report c WHERE c.nurse_id IS NOT NULL AND c.nurse_id NOT IN (SELECT person_id FROM nurse WHERE person_id IS NOT NULL))
UNION ALL SELECT 'med_order', 'doc_id', 'doctor', (SELECT count(*) FROM med_order c WHERE c.doc_id IS NOT NULL AND c.doc_id NOT IN (SELECT person_id FROM doctor WHERE person_id IS NOT NULL))
UNION ALL SELECT 'order_medicine', 'order_id', 'med_order', (SELECT count(*) FROM order_medicine c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM med_order WHERE order_id IS NOT NULL))
UNION ALL SELECT 'order_medicine', 'medicine', 'medicine', (SELECT count(*) FROM order_medicine c WHERE c.medicine IS NOT NULL AND c.medicine NOT IN (SELECT medicine_id FROM medicine WHERE medicine_id IS NOT NULL))
UNION ALL SELECT 'order_service', 'order_id', 'med_order', (SELECT count(*) FROM order_service c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM med_order WHERE order_id IS NOT NULL))
UNION ALL SELECT 'order_service', 'service', 'service', (SELECT count(*) FROM order_service c WHERE c.service IS NOT NULL AND c.service NOT IN (SELECT service_id FROM service WHERE service_id IS NOT NULL))
UNION ALL SELECT 'invoice', 'inv_id', 'med_order', (SELECT count(*) FROM invoice c WHERE c.inv_id IS NOT NULL AND c.inv_id NOT IN (SELECT order_id FROM med_order WHERE order_id IS NOT NULL))
UNION ALL SELECT 'invoice', 'patient_id', 'patient', (SELECT count(*) FROM invoice c WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT person_id FROM patient WHERE person_id IS NOT NULL))
