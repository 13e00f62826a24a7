-- after: billing_model
answer AS (SELECT invoice_id, client_id, start_date, subtotal, tax, total, shipment_type FROM merged_invoices)
SELECT * FROM answer
