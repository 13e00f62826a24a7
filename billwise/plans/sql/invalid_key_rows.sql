-- after: billing_model
answer AS (
    SELECT feed, file_name, line_no, 'client_id' AS role, client_id_raw AS raw_value FROM judged WHERE bad_client_id
    UNION ALL
    SELECT feed, file_name, line_no, 'invoice_id', invoice_id_raw FROM judged WHERE bad_invoice_id)
SELECT * FROM answer
