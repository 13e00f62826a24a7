-- after: billing_model
copies AS (
    SELECT 'client_feed_a' AS feed, file_name, count(*) AS n_rows FROM client_feed_a GROUP BY file_name
    UNION ALL SELECT 'client_feed_b', file_name, count(*) FROM client_feed_b GROUP BY file_name
    UNION ALL SELECT 'client_feed_c', file_name, count(*) FROM client_feed_c GROUP BY file_name
    UNION ALL SELECT 'invoice_feed_a', file_name, count(*) FROM invoice_feed_a GROUP BY file_name
    UNION ALL SELECT 'invoice_feed_b', file_name, count(*) FROM invoice_feed_b GROUP BY file_name),
kept_lines AS (
    SELECT 'x' AS kind, file_name, line_no, start_date, NULL::DECIMAL(18, 2) AS total FROM std_clients
    UNION ALL SELECT 'i', file_name, line_no, start_date, total FROM std_invoices),
answer AS (
    SELECT j.feed, j.file_name, count(*)::BIGINT AS lines,
           (any_value(c.n_rows) - count(*))::BIGINT AS copies,
           count(*) FILTER (WHERE bad_client_id OR bad_invoice_id)::BIGINT AS dropped_id,
           count(*) FILTER (WHERE bad_name AND NOT bad_client_id AND NOT bad_invoice_id)::BIGINT AS dropped_name,
           count(k.line_no)::BIGINT AS kept,
           count(k.line_no) FILTER (WHERE k.start_date IS NULL)::BIGINT AS null_date,
           CASE WHEN j.feed LIKE 'invoice%' THEN count(k.line_no) FILTER (WHERE k.total IS NULL) END::BIGINT AS null_total
    FROM judged j JOIN copies c ON c.feed = j.feed AND c.file_name = j.file_name
    LEFT JOIN kept_lines k ON k.file_name = j.file_name AND k.line_no = j.line_no
    GROUP BY j.feed, j.file_name)
SELECT * FROM answer
