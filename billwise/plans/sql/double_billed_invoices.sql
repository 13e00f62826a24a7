-- after: billing_model
complete AS (SELECT * FROM merged_invoices WHERE invoice_id IS NOT NULL AND client_id IS NOT NULL
             AND start_date IS NOT NULL AND total IS NOT NULL)
SELECT a.invoice_id AS first_id, b.invoice_id AS second_id, a.client_id, a.total,
       (b.start_date - a.start_date)::INTEGER AS days_apart
FROM complete a JOIN complete b ON a.client_id = b.client_id AND a.total = b.total
     AND b.start_date - a.start_date BETWEEN 0 AND 7
     AND (a.start_date < b.start_date OR a.invoice_id < b.invoice_id)
