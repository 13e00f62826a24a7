-- after: billing_model
answer AS (
    SELECT client_id, client_name, strftime(start_date, '%Y-%m') AS year_month,
           coalesce(sum(total), 0)::DECIMAL(38, 2) AS total, count(*)::BIGINT AS invoices
    FROM billed WHERE start_date IS NOT NULL GROUP BY ALL)
SELECT * FROM answer
