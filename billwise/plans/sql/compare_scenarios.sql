-- after: billing_model
plain AS (
    SELECT client_id, client_name, coalesce(sum(total), 0)::DECIMAL(38, 2) AS total
    FROM billed GROUP BY client_id, client_name),
discounted AS (
    SELECT client_id, client_name, coalesce(sum(total * rate), 0)::DECIMAL(38, 3) AS total
    FROM billed GROUP BY client_id, client_name),
answer AS (
    SELECT p.client_id, p.client_name, p.total, d.total AS discounted_total,
           (coalesce(p.total, 0) - coalesce(d.total, 0))::DECIMAL(38, 3) AS difference
    FROM plain p JOIN discounted d ON d.client_id = p.client_id AND d.client_name = p.client_name)
SELECT * FROM answer
