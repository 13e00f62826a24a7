-- after: billing_model
amounts AS (
    SELECT j.feed, j.file_name, j.line_no, j.bad_client_id OR j.bad_invoice_id AS bad_id, j.bad_name, s.invoice_id,
        CASE WHEN regexp_full_match(j.total_value, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(j.total_value, '[0-9]+')) <= 16
             THEN round(CAST(j.total_value AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) END AS total
    FROM judged j LEFT JOIN std_invoices s ON s.file_name = j.file_name AND s.line_no = j.line_no
    WHERE j.feed LIKE 'invoice_feed_%'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id, bad_id OR bad_name OR total IS NULL
                                 ORDER BY file_name, line_no) AS version
    FROM amounts),
outcomes AS (
    SELECT r.feed, r.total,
        CASE WHEN bad_id THEN 'bad_id' WHEN bad_name THEN 'bad_name' WHEN r.total IS NULL THEN 'no_amount'
             WHEN version > 1 THEN 'superseded'
             WHEN m.client_id IS NULL OR m.client_name IS NULL THEN 'unmatched' ELSE 'billed' END AS outcome
    FROM ranked r LEFT JOIN model m ON m.invoice_id IS NOT DISTINCT FROM r.invoice_id)
SELECT feed, outcome, count(*)::BIGINT AS lines, coalesce(sum(total), 0)::DECIMAL(38, 2) AS amount
FROM outcomes GROUP BY feed, outcome
