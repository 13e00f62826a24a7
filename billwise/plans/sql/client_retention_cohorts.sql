-- after: billing_model
months AS (
    SELECT client_id, date_trunc('month', start_date) AS month, sum(total) AS total
    FROM billed WHERE start_date IS NOT NULL GROUP BY ALL),
firsts AS (SELECT client_id, min(month) AS cohort FROM months GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS cohort_clients FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, date_diff('month', cohort, month)::INTEGER AS months_since,
       cohort_clients, count(*)::BIGINT AS clients, count(*) / cohort_clients AS retention,
       coalesce(sum(total), 0)::DECIMAL(38, 2) AS total
FROM months JOIN firsts USING (client_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_clients
