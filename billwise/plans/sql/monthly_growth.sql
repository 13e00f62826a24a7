-- after: billing_model
months AS (
    SELECT client_id, client_name, strftime(start_date, '%Y-%m') AS year_month,
           coalesce(sum(total), 0)::DECIMAL(38, 2) AS total
    FROM billed WHERE start_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY ALL),
series AS (
    SELECT *, lag(total) OVER (PARTITION BY client_id ORDER BY year_month) AS prev,
           client_id = (SELECT min(client_id) FROM months) AS first_client
    FROM months),
answer AS (
    SELECT client_id, client_name, year_month, total,
           CASE WHEN prev IS NULL AND first_client THEN 0 ELSE total - prev END::DECIMAL(38, 2) AS mom_delta,
           CASE WHEN prev IS NULL AND first_client THEN 0.0
                WHEN prev <> 0 THEN (total - prev)::DOUBLE / prev::DOUBLE * 100 END AS mom_growth_pct
    FROM series)
SELECT * FROM answer ORDER BY client_id, year_month
