-- Units, orders and revenue per price-list item with at least one line.
SELECT 'medicine' AS kind, m.medicine_id AS item_id, m.name, count(*) AS units,
       count(DISTINCT om.order_id) AS orders, CAST(count(*) * m.price AS BIGINT) AS revenue
FROM order_medicine om JOIN medicine m ON om.medicine = m.medicine_id
GROUP BY m.medicine_id, m.name, m.price
UNION ALL
SELECT 'service', s.service_id, s.name, count(*), count(DISTINCT os.order_id), CAST(count(*) * s.price AS BIGINT)
FROM order_service os JOIN service s ON os.service = s.service_id
GROUP BY s.service_id, s.name, s.price
