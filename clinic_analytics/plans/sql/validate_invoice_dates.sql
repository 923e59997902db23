-- Invoices due before issue or naming no known order.
SELECT inv_id, coalesce(payment_due_date < invoice_date, false) AS due_before_issue,
       inv_id NOT IN (SELECT order_id FROM med_order WHERE order_id IS NOT NULL) AS unknown_order
FROM invoice
WHERE coalesce(payment_due_date < invoice_date, false)
   OR inv_id NOT IN (SELECT order_id FROM med_order WHERE order_id IS NOT NULL)
