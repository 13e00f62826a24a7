-- after: billing_model
answer AS (
    SELECT DISTINCT ON (client_id) client_id, client_name, status, start_date, tier, file_name, line_no
    FROM std_clients WHERE client_id IS NOT NULL ORDER BY client_id, file_name, line_no)
SELECT * FROM answer
