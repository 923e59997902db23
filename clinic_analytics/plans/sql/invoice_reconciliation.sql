-- Billed amount against the priced order lines, per invoice.
WITH lines AS (
  SELECT om.order_id, m.price FROM order_medicine om JOIN medicine m ON om.medicine = m.medicine_id
  UNION ALL
  SELECT os.order_id, s.price FROM order_service os JOIN service s ON os.service = s.service_id
), totals AS (
  SELECT o.order_id, coalesce((SELECT sum(price) FROM lines l WHERE l.order_id = o.order_id), 0) AS priced
  FROM med_order o
)
SELECT i.inv_id, CAST(i.total_amount AS BIGINT) AS billed, CAST(t.priced AS BIGINT) AS priced,
       CAST(i.total_amount - t.priced AS BIGINT) AS difference, (i.total_amount - t.priced) = 0 AS matched
FROM invoice i LEFT JOIN totals t ON t.order_id = i.inv_id
