-- Feed lines (file_name, line_no) loaded more than once, per feed table.
SELECT 'client_feed_a' AS feed, file_name, line_no, count(*)::BIGINT AS copies FROM client_feed_a GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'client_feed_b', file_name, line_no, count(*) FROM client_feed_b GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'client_feed_c', file_name, line_no, count(*) FROM client_feed_c GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'invoice_feed_a', file_name, line_no, count(*) FROM invoice_feed_a GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'invoice_feed_b', file_name, line_no, count(*) FROM invoice_feed_b GROUP BY ALL HAVING count(*) > 1
