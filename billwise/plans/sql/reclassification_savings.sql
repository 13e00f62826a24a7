-- after: billing_model
savings AS (
    SELECT client_id, client_name, coalesce(sum(total), 0)::DECIMAL(38, 3) AS old_total,
           coalesce(sum(total * reclass_rate), 0)::DECIMAL(38, 3) AS discounted_total
    FROM billed GROUP BY client_id, client_name),
answer AS (
    SELECT client_id, client_name, old_total, discounted_total,
           (old_total - discounted_total)::DECIMAL(38, 3) AS savings,
           CASE WHEN old_total <> 0 THEN (old_total - discounted_total)::DOUBLE / old_total::DOUBLE * 100 END AS percent_savings
    FROM savings)
SELECT * FROM answer ORDER BY discounted_total DESC, client_id
