-- One line per doctor: appointments, patients, notes, orders and value ordered.
WITH d AS (SELECT DISTINCT person_id AS doctor_id FROM staff WHERE role = 'doctor'),
lines AS (
  SELECT om.order_id, m.price FROM order_medicine om JOIN medicine m ON om.medicine = m.medicine_id
  UNION ALL
  SELECT os.order_id, s.price FROM order_service os JOIN service s ON os.service = s.service_id
)
SELECT d.doctor_id,
  (SELECT count(DISTINCT app_id) FROM appointment a WHERE a.doctor_id = d.doctor_id) AS appointments,
  (SELECT count(DISTINCT patient_id) FROM appointment a WHERE a.doctor_id = d.doctor_id) AS patients,
  (SELECT count(*) FROM report r WHERE r.doctor_id = d.doctor_id) AS reports,
  (SELECT count(*) FROM med_order o WHERE o.doc_id = d.doctor_id) AS orders,
  CAST(coalesce((SELECT sum(l.price) FROM med_order o JOIN lines l ON l.order_id = o.order_id WHERE o.doc_id = d.doctor_id), 0) AS BIGINT) AS order_value
FROM d
