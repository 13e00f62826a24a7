-- after: billing_model
answer AS (
    SELECT file_name, line_no, invoice_id, client_id, start_date, landed_at,
           (CAST(timezone('UTC', landed_at) AS DATE) - start_date)::INT AS days_late
    FROM std_invoices WHERE start_date IS NOT NULL)
SELECT * FROM answer WHERE days_late > 45
