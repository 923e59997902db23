-- Every order priced from its medicine and service lines.
WITH lines AS (
  SELECT om.order_id, m.price FROM order_medicine om JOIN medicine m ON om.medicine = m.medicine_id
  UNION ALL
  SELECT os.order_id, s.price FROM order_service os JOIN service s ON os.service = s.service_id
)
SELECT o.order_id, CAST(coalesce((SELECT sum(price) FROM lines l WHERE l.order_id = o.order_id), 0) AS BIGINT) AS total_amount
FROM med_order o
