-- after: billing_model
as_of AS (SELECT DISTINCT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS as_of_month FROM invoice_lines),
seen AS (
    SELECT a.as_of_month, s.invoice_id,
        first(start_date ORDER BY file_name, line_no) FILTER (WHERE start_date IS NOT NULL) AS start_date,
        first(total ORDER BY file_name, line_no) FILTER (WHERE total IS NOT NULL) AS total
    FROM as_of a JOIN std_invoices s ON strftime(s.landed_at AT TIME ZONE 'UTC', '%Y-%m') <= a.as_of_month
    GROUP BY a.as_of_month, s.invoice_id)
SELECT as_of_month, strftime(start_date, '%Y-%m') AS year_month, count(*)::BIGINT AS invoices,
       coalesce(sum(total), 0)::DECIMAL(38, 2) AS total
FROM seen WHERE start_date IS NOT NULL GROUP BY ALL
