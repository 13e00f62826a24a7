WITH cells AS (
    SELECT trim(doc, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) AS doc, upper(trim(sku, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160))) AS sku FROM item_feed
    WHERE trim(sku, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')),
baskets AS (
    SELECT DISTINCT doc, sku FROM cells
    WHERE doc NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')),
sold AS (SELECT sku, count(*) AS n FROM baskets GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*)::BIGINT AS invoices,
       count(*) * (SELECT count(DISTINCT doc) FROM baskets)::DOUBLE / (max(sa.n) * max(sb.n)) AS lift
FROM baskets a JOIN baskets b ON a.doc = b.doc AND a.sku < b.sku
JOIN sold sa ON sa.sku = a.sku JOIN sold sb ON sb.sku = b.sku GROUP BY a.sku, b.sku
