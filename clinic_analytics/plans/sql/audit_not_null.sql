-- Null count of every required column.
SELECT 'person' AS table_name, 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS violations FROM person
UNION ALL SELECT 'person', 'name', count(*) FILTER (WHERE name IS NULL) FROM person
UNION ALL SELECT 'person', 'surname', count(*) FILTER (WHERE surname IS NULL) FROM person
UNION ALL SELECT 'person', 'date_of_birth', count(*) FILTER (WHERE date_of_birth IS NULL) FROM person
UNION ALL SELECT 'person', 'sex', count(*) FILTER (WHERE sex IS NULL) FROM person
UNION ALL SELECT 'patient', 'person_id', count(*) FILTER (WHERE person_id IS NULL) FROM patient
UNION ALL SELECT 'staff', 'person_id', count(*) FILTER (WHERE person_id IS NULL) FROM staff
UNION ALL SELECT 'staff', 'role', count(*) FILTER (WHERE role IS NULL) FROM staff
UNION ALL SELECT 'staff', 'salary', count(*) FILTER (WHERE salary IS NULL) FROM staff
UNION ALL SELECT 'medicine', 'medicine_id', count(*) FILTER (WHERE medicine_id IS NULL) FROM medicine
UNION ALL SELECT 'medicine', 'price', count(*) FILTER (WHERE price IS NULL) FROM medicine
UNION ALL SELECT 'medicine', 'name', count(*) FILTER (WHERE name IS NULL) FROM medicine
UNION ALL SELECT 'service', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM service
UNION ALL SELECT 'service', 'name', count(*) FILTER (WHERE name IS NULL) FROM service
UNION ALL SELECT 'service', 'price', count(*) FILTER (WHERE price IS NULL) FROM service
UNION ALL SELECT 'appointment', 'app_id', count(*) FILTER (WHERE app_id IS NULL) FROM appointment
UNION ALL SELECT 'appointment', 'app_time', count(*) FILTER (WHERE app_time IS NULL) FROM appointment
UNION ALL SELECT 'appointment', 'room', count(*) FILTER (WHERE room IS NULL) FROM appointment
UNION ALL SELECT 'medical_chart', 'chart_id', count(*) FILTER (WHERE chart_id IS NULL) FROM medical_chart
UNION ALL SELECT 'medical_chart', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM medical_chart
UNION ALL SELECT 'report', 'report_id', count(*) FILTER (WHERE report_id IS NULL) FROM report
UNION ALL SELECT 'report', 'create_time', count(*) FILTER (WHERE create_time IS NULL) FROM report
UNION ALL SELECT 'report', 'results_of_consultation', count(*) FILTER (WHERE results_of_consultation IS NULL) FROM report
UNION ALL SELECT 'med_order', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM med_order
UNION ALL SELECT 'order_medicine', 'ord_med_id', count(*) FILTER (WHERE ord_med_id IS NULL) FROM order_medicine
UNION ALL SELECT 'order_service', 'ord_ser_id', count(*) FILTER (WHERE ord_ser_id IS NULL) FROM order_service
UNION ALL SELECT 'invoice', 'inv_id', count(*) FILTER (WHERE inv_id IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'payment_due_date', count(*) FILTER (WHERE payment_due_date IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'tax_amount', count(*) FILTER (WHERE tax_amount IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM invoice
