-- after: billing_model
items AS (
    SELECT DISTINCT file_name, line_no, trim(doc, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) AS doc, upper(trim(sku, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160))) AS sku,
           trim(qty, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) AS qty, trim(amount, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) AS amount FROM item_feed),
sold AS (
    SELECT CASE WHEN doc NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN doc END AS doc,
           CASE WHEN sku NOT IN ('', 'NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN sku END AS sku,
           CASE WHEN regexp_full_match(qty, '[0-9]+') THEN qty::BIGINT ELSE 0 END AS units,
           CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN round(amount::DECIMAL(38, 18), 2) END AS amount FROM items),
listed AS (
    SELECT upper(trim(sku, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160))) AS sku, file_name, line_no, nullif(trim(title, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)), '') AS title,
           lower(nullif(trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)), '')) AS category FROM product_feed),
products AS (
    SELECT sku, first(title ORDER BY file_name, line_no) FILTER (WHERE title IS NOT NULL) AS title,
           first(category ORDER BY file_name, line_no) FILTER (WHERE category IS NOT NULL) AS category
    FROM listed GROUP BY sku),
sums AS (
    SELECT strftime(i.start_date, '%Y-%m') AS year_month, s.sku, sum(units)::BIGINT AS units,
           coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue, count(DISTINCT doc)::BIGINT AS invoices
    FROM sold s LEFT JOIN merged_invoices i ON i.invoice_id = s.doc GROUP BY ALL)
SELECT year_month, s.sku, title, category, units, revenue, invoices
FROM sums s LEFT JOIN products p ON p.sku = s.sku
