-- after: billing_model
answer AS (
    SELECT client_id, client_name, coalesce(sum(total * rate), 0)::DECIMAL(38, 3) AS total
    FROM billed GROUP BY client_id, client_name)
SELECT * FROM answer ORDER BY total DESC, client_id LIMIT 5
