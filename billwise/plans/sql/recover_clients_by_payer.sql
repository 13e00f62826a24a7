-- after: billing_model
named AS (SELECT client_name, count(*) AS found, min(client_id) AS client_id FROM merged_clients
          WHERE client_name IS NOT NULL GROUP BY client_name),
cell AS (SELECT file_name, line_no, col, v FROM cleaned WHERE feed = 'invoice_feed_b'),
payers AS (
    SELECT file_name, line_no,
        max(v) FILTER (WHERE col = 'acct') AS acct, max(v) FILTER (WHERE col = 'doc') AS invoice_id,
        max(v) FILTER (WHERE col = 'total') AS amount,
        max(v) FILTER (WHERE col = 'payer' AND regexp_full_match(v, '[A-Za-z''-]+ [A-Za-z''-]+')) AS payer
    FROM cell GROUP BY file_name, line_no),
titled AS (
    SELECT *, regexp_replace(array_to_string(list_transform(regexp_extract_all(lower(payer), '[a-z]+[^a-z]?|[^a-z]'),
                  lambda piece: upper(piece[1]) || piece[2:]), ''), '[^A-Za-z ]', '', 'g') AS payer_name
    FROM payers)
SELECT t.file_name, t.line_no, t.invoice_id, t.payer_name, coalesce(n.found, 0)::BIGINT AS candidates,
       CASE WHEN n.found = 1 THEN n.client_id END AS client_id,
       CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(amount, '[0-9]+')) <= 16
            THEN round(CAST(amount AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) END AS total
FROM titled t LEFT JOIN named n ON n.client_name = t.payer_name
WHERE t.acct IS NULL OR t.acct NOT IN (SELECT client_id FROM merged_clients)
