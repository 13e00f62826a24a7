-- after: billing_model
answer AS (SELECT file_name, line_no, client_id, client_name, status, start_date, tier FROM std_clients)
SELECT * FROM answer
