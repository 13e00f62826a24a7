-- after: billing_model
answer AS (
    SELECT invoice_id, client_id, start_date, total,
           CASE WHEN client_id IS NULL THEN 'no_client_id' ELSE 'unknown_client' END AS reason
    FROM merged_invoices i
    WHERE client_id IS NULL OR NOT EXISTS (SELECT 1 FROM merged_clients c WHERE c.client_id = i.client_id))
SELECT * FROM answer
