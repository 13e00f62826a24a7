-- after: billing_model
answer AS (
    SELECT client_id, client_name, coalesce(sum(total), 0)::DECIMAL(38, 2) AS total,
           coalesce(sum(total * rate), 0)::DECIMAL(38, 3) AS discounted_total,
           (coalesce(sum(total), 0)::DECIMAL(38, 3) - coalesce(sum(total * reclass_rate), 0)::DECIMAL(38, 3))::DECIMAL(38, 3) AS savings,
           count(*)::BIGINT AS invoices,
           count(DISTINCT strftime(start_date, '%Y-%m'))::BIGINT AS months_billed,
           min(start_date) AS first_billed, max(start_date) AS last_billed,
           coalesce(sum(total), 0)::DECIMAL(38, 3) AS old_total
    FROM billed GROUP BY client_id, client_name)
SELECT client_id, client_name, total, discounted_total, savings,
       CASE WHEN old_total <> 0 THEN savings::DOUBLE / old_total::DOUBLE * 100 END AS percent_savings,
       invoices, months_billed, first_billed, last_billed
FROM answer
