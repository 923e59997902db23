-- Orders that no invoice refers to.
SELECT order_id, doc_id FROM med_order o
WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.inv_id = o.order_id)
