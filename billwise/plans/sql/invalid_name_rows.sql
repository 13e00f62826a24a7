-- after: billing_model
answer AS (
    SELECT feed, file_name, line_no, name_raw AS raw_value FROM judged
    WHERE bad_name AND NOT bad_client_id AND NOT bad_invoice_id)
SELECT * FROM answer
