-- Invoices, billed amount, tax and distinct patients per month of issue.
SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoices,
       CAST(sum(total_amount) AS BIGINT) AS billed, CAST(sum(tax_amount) AS BIGINT) AS tax,
       count(DISTINCT patient_id) AS patients
FROM invoice GROUP BY 1
