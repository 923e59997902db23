-- Orders and their total priced value per ordering doctor.
WITH lines AS (
  SELECT om.order_id, m.price FROM order_medicine om JOIN medicine m ON om.medicine = m.medicine_id
  UNION ALL
  SELECT os.order_id, s.price FROM order_service os JOIN service s ON os.service = s.service_id
), totals AS (
  SELECT o.order_id, o.doc_id, coalesce((SELECT sum(price) FROM lines l WHERE l.order_id = o.order_id), 0) AS total
  FROM med_order o
)
SELECT doc_id, count(*) AS orders, CAST(sum(total) AS BIGINT) AS value
FROM totals WHERE doc_id IS NOT NULL GROUP BY doc_id
