-- Invoices, amounts and first and last invoice dates per patient.
SELECT patient_id, count(*) AS invoices, CAST(sum(total_amount) AS BIGINT) AS billed,
       CAST(sum(tax_amount) AS BIGINT) AS tax, min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM invoice WHERE patient_id IS NOT NULL GROUP BY patient_id
