-- Key values held by two or more rows, per table.
SELECT 'person' AS table_name, 'person_id' AS key_columns, (SELECT count(*) FROM (SELECT person_id FROM person WHERE person_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'patient', 'person_id', (SELECT count(*) FROM (SELECT person_id FROM patient WHERE person_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'staff', 'person_id,role', (SELECT count(*) FROM (SELECT person_id, role FROM staff WHERE person_id IS NOT NULL AND role IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'medicine', 'medicine_id', (SELECT count(*) FROM (SELECT medicine_id FROM medicine WHERE medicine_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'service', 'service_id', (SELECT count(*) FROM (SELECT service_id FROM service WHERE service_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'appointment', 'app_id', (SELECT count(*) FROM (SELECT app_id FROM appointment WHERE app_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'medical_chart', 'chart_id', (SELECT count(*) FROM (SELECT chart_id FROM medical_chart WHERE chart_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'report', 'report_id', (SELECT count(*) FROM (SELECT report_id FROM report WHERE report_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'med_order', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM med_order WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'order_medicine', 'ord_med_id', (SELECT count(*) FROM (SELECT ord_med_id FROM order_medicine WHERE ord_med_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'order_service', 'ord_ser_id', (SELECT count(*) FROM (SELECT ord_ser_id FROM order_service WHERE ord_ser_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'invoice', 'inv_id', (SELECT count(*) FROM (SELECT inv_id FROM invoice WHERE inv_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
