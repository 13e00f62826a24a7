-- after: billing_model
answer AS (SELECT file_name, line_no, invoice_id, client_id, start_date, subtotal, tax, total, shipment_type FROM std_invoices)
SELECT * FROM answer
