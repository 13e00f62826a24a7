-- after: billing_model
answer AS (
    SELECT client_id, client_name, status, strftime(start_date, '%Y-%m-%d') AS start_date, tier
    FROM merged_clients)
SELECT * FROM answer
