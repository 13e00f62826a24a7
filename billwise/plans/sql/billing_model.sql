-- The billing chain as plain SQL: every feed line is cut into cells, every cell is tested,
-- per-file shares decide column roles, lines are standardized with those roles, versions are
-- merged by first non-null value in (file_name, line_no) order, and invoices get client names.
WITH RECURSIVE
positions(feed, family, col, pos) AS (VALUES
    ('client_feed_a', 'clients', 'client_id', 1), ('client_feed_a', 'clients', 'client_name', 2),
    ('client_feed_a', 'clients', 'status', 3), ('client_feed_a', 'clients', 'opened', 4),
    ('client_feed_b', 'clients', 'ref', 1), ('client_feed_b', 'clients', 'label', 2),
    ('client_feed_b', 'clients', 'tier', 3), ('client_feed_b', 'clients', 'since', 4),
    ('client_feed_c', 'clients', 'acct', 1), ('client_feed_c', 'clients', 'shown_as', 2),
    ('client_feed_c', 'clients', 'flag', 3), ('client_feed_c', 'clients', 'joined', 4),
    ('client_feed_c', 'clients', 'ccy', 5),
    ('invoice_feed_a', 'invoices', 'invoice_id', 1), ('invoice_feed_a', 'invoices', 'client_id', 2),
    ('invoice_feed_a', 'invoices', 'billed', 3), ('invoice_feed_a', 'invoices', 'subtotal', 4),
    ('invoice_feed_a', 'invoices', 'tax', 5), ('invoice_feed_a', 'invoices', 'total', 6),
    ('invoice_feed_a', 'invoices', 'ship', 7),
    ('invoice_feed_b', 'invoices', 'doc', 1), ('invoice_feed_b', 'invoices', 'acct', 2),
    ('invoice_feed_b', 'invoices', 'payer', 3), ('invoice_feed_b', 'invoices', 'issued', 4),
    ('invoice_feed_b', 'invoices', 'total', 5), ('invoice_feed_b', 'invoices', 'mode', 6),
    ('invoice_feed_b', 'invoices', 'ccy', 7)
),
rules(family, step, role, test, threshold) AS (VALUES
    ('clients', 1, 'client_id', 'client_id', 0.8), ('clients', 2, 'client_name', 'name', 0.8),
    ('clients', 3, 'status', 'status', 0.8), ('clients', 4, 'start_date', 'date', 0.4),
    ('clients', 5, 'currency', 'usd', 0.8),
    ('invoices', 1, 'invoice_id', 'invoice_id', 0.8), ('invoices', 2, 'client_id', 'client_id', 0.8),
    ('invoices', 3, 'currency', 'usd_exact', 0.8), ('invoices', 4, 'client_name', 'name', 0.8),
    ('invoices', 5, 'start_date', 'date', 0.4), ('invoices', 6, 'shipment_type', 'shipment', 0.8)
),
header_roles(family, role) AS (VALUES
    ('clients', 'client_id'), ('clients', 'client_name'), ('clients', 'status'),
    ('clients', 'start_date'), ('clients', 'tier'),
    ('invoices', 'invoice_id'), ('invoices', 'client_id'), ('invoices', 'client_name'),
    ('invoices', 'start_date'), ('invoices', 'shipment_type'), ('invoices', 'subtotal'),
    ('invoices', 'tax'), ('invoices', 'total')
),
client_lines AS (
    SELECT 'client_feed_a' AS feed, file_name, line_no, NULL::TIMESTAMPTZ AS landed_at,
           client_id AS c1, client_name AS c2, status AS c3, opened AS c4,
           NULL::VARCHAR AS c5, NULL::VARCHAR AS c6, NULL::VARCHAR AS c7
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM client_feed_a)
    UNION ALL SELECT 'client_feed_b', file_name, line_no, NULL, ref, label, tier, since, NULL, NULL, NULL
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM client_feed_b)
    UNION ALL SELECT 'client_feed_c', file_name, line_no, NULL, acct, shown_as, flag, joined, ccy, NULL, NULL
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM client_feed_c)
),
invoice_lines AS (
    SELECT 'invoice_feed_a' AS feed, file_name, line_no, landed_at,
           invoice_id AS c1, client_id AS c2, billed AS c3, subtotal AS c4, tax AS c5, total AS c6, ship AS c7
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM invoice_feed_a)
    UNION ALL SELECT 'invoice_feed_b', file_name, line_no, landed_at, doc, acct, payer, issued, total, mode, ccy
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM invoice_feed_b)
),
lines AS (SELECT * FROM client_lines UNION ALL SELECT * FROM invoice_lines),
cells AS (
    SELECT l.feed, p.family, l.file_name, l.line_no, p.col, p.pos,
           [l.c1, l.c2, l.c3, l.c4, l.c5, l.c6, l.c7][p.pos] AS raw
    FROM lines l JOIN positions p ON p.feed = l.feed
),
cleaned AS (
    SELECT *, CASE WHEN trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
                   THEN NULL ELSE trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS v
    FROM cells
),
date_shapes AS (
    SELECT v,
        CASE
            WHEN regexp_full_match(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?') THEN 'iso'
            WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') THEN 'mdy4'
            WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{2}') THEN 'mdy2'
            WHEN regexp_full_match(v, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN 'ymdt'
            WHEN regexp_full_match(v, '\d{4}/\d{1,2}/\d{1,2}') THEN 'ymd'
            WHEN regexp_full_match(lower(v), '\d{1,2}-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d{4}') THEN 'dmon4'
            WHEN regexp_full_match(lower(v), '\d{1,2}-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d{2}') THEN 'dmon2'
            WHEN regexp_full_match(lower(v), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{1,2}, \d{4}') THEN 'mond4'
            WHEN regexp_full_match(v, '\d{1,2}-\d{1,2}-\d{4}') THEN 'dmy4'
        END AS layout,
        list_transform(regexp_extract_all(v, '\d+'), lambda x: CAST(x AS BIGINT)) AS n,
        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                      regexp_extract(lower(v), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)')) AS mon
    FROM (SELECT DISTINCT v FROM cleaned WHERE v IS NOT NULL)
),
date_parts AS (
    SELECT v,
        CASE layout WHEN 'iso' THEN CAST(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 1) AS BIGINT)
                    WHEN 'mdy4' THEN n[3] WHEN 'mdy2' THEN n[3] + CASE WHEN n[3] >= 69 THEN 1900 ELSE 2000 END
                    WHEN 'ymdt' THEN n[1] WHEN 'ymd' THEN n[1]
                    WHEN 'dmon4' THEN n[2] WHEN 'dmon2' THEN n[2] + CASE WHEN n[2] >= 69 THEN 1900 ELSE 2000 END
                    WHEN 'mond4' THEN n[2] WHEN 'dmy4' THEN n[3] END AS y,
        CASE layout WHEN 'iso' THEN CAST(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 2) AS BIGINT)
                    WHEN 'mdy4' THEN n[1] WHEN 'mdy2' THEN n[1] WHEN 'ymdt' THEN n[2] WHEN 'ymd' THEN n[2]
                    WHEN 'dmon4' THEN mon WHEN 'dmon2' THEN mon WHEN 'mond4' THEN mon
                    WHEN 'dmy4' THEN n[2] END AS m,
        CASE layout WHEN 'iso' THEN CAST(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 3) AS BIGINT)
                    WHEN 'mdy4' THEN n[2] WHEN 'mdy2' THEN n[2] WHEN 'ymdt' THEN n[3] WHEN 'ymd' THEN n[3]
                    WHEN 'dmon4' THEN n[1] WHEN 'dmon2' THEN n[1] WHEN 'mond4' THEN n[1]
                    WHEN 'dmy4' THEN n[1] END AS d,
        CASE layout WHEN 'iso' THEN TRY_CAST(NULLIF(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 4), '') AS BIGINT)
                    WHEN 'ymdt' THEN n[4] END AS hh,
        CASE layout WHEN 'iso' THEN TRY_CAST(NULLIF(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 5), '') AS BIGINT)
                    WHEN 'ymdt' THEN n[5] END AS mi,
        CASE layout WHEN 'iso' THEN TRY_CAST(NULLIF(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 6), '') AS BIGINT)
                    WHEN 'ymdt' THEN n[6] END AS ss,
        CASE layout WHEN 'iso' THEN regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 7) ELSE '' END AS off
    FROM date_shapes
),
date_values AS (
    SELECT v, hh, mi, off,
        CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
             THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS local_date,
        coalesce(hh <= 23 AND mi <= 59 AND coalesce(ss <= 59, true), hh IS NULL) AS time_ok,
        CASE WHEN off IN ('', 'Z') THEN 0
             ELSE (CASE WHEN off[1] = '-' THEN -1 ELSE 1 END)
                  * (CAST(off[2:3] AS BIGINT) * 60 + CAST(off[5:6] AS BIGINT)) END AS off_minutes
    FROM date_parts
),
dates AS (
    SELECT v, CASE WHEN NOT time_ok THEN NULL
                   WHEN off = '' THEN local_date
                   ELSE CAST(local_date + CAST(floor((hh * 60 + mi - off_minutes) / 1440.0) AS INTEGER) AS DATE)
              END AS parsed
    FROM date_values
),
tested AS (
    SELECT c.*, dt.parsed,
        coalesce(regexp_full_match(c.v, '[A-Z][0-9]{5}'), false) AS t_client_id,
        coalesce(regexp_full_match(c.v, 'INV-[A-Z0-9]{7}'), false) AS t_invoice_id,
        coalesce(regexp_full_match(c.v, '[A-Za-z''-]+ [A-Za-z''-]+'), false) AS t_name,
        coalesce(lower(c.v) IN ('active', 'inactive', 'y', 'n'), false) AS t_status,
        dt.parsed IS NOT NULL AS t_date,
        coalesce(c.v IN ('2DAY', 'GROUND', 'FREIGHT', 'EXPRESS'), false) AS t_shipment,
        coalesce(lower(c.v) = 'usd', false) AS t_usd,
        coalesce(c.v = 'USD', false) AS t_usd_exact
    FROM cleaned c LEFT JOIN dates dt ON dt.v = c.v
),
shares AS (
    SELECT feed, family, file_name, col, pos, count(*) AS n_lines,
        avg(t_client_id::INT) AS s_client_id, avg(t_invoice_id::INT) AS s_invoice_id,
        avg(t_name::INT) AS s_name, avg(t_status::INT) AS s_status, avg(t_date::INT) AS s_date,
        avg(t_shipment::INT) AS s_shipment, avg(t_usd::INT) AS s_usd, avg(t_usd_exact::INT) AS s_usd_exact
    FROM tested GROUP BY feed, family, file_name, col, pos
),
profile AS (
    SELECT s.*, r.role AS rule_role, r.step, r.threshold,
        CASE r.test WHEN 'client_id' THEN s_client_id WHEN 'invoice_id' THEN s_invoice_id
                    WHEN 'name' THEN s_name WHEN 'status' THEN s_status WHEN 'date' THEN s_date
                    WHEN 'shipment' THEN s_shipment WHEN 'usd' THEN s_usd WHEN 'usd_exact' THEN s_usd_exact
        END > r.threshold AS passes
    FROM shares s JOIN rules r ON r.family = s.family
),
header_cols AS (
    SELECT DISTINCT s.feed, s.family, s.file_name, s.col
    FROM shares s JOIN header_roles h ON h.family = s.family AND h.role = s.col
),
candidates AS (
    SELECT p.feed, p.file_name, p.step, p.col, p.pos FROM profile p
    WHERE p.passes
      AND NOT EXISTS (SELECT 1 FROM header_cols h WHERE h.feed = p.feed AND h.file_name = p.file_name AND h.col = p.col)
      AND NOT EXISTS (SELECT 1 FROM header_cols h WHERE h.feed = p.feed AND h.file_name = p.file_name AND h.col = p.rule_role)
),
files AS (
    SELECT s.feed, s.family, s.file_name,
           list(s.col) FILTER (WHERE h.col IS NOT NULL) AS taken
    FROM (SELECT DISTINCT feed, family, file_name, col FROM shares) s
    LEFT JOIN header_cols h USING (feed, family, file_name, col)
    GROUP BY s.feed, s.family, s.file_name
),
walk(feed, family, file_name, step, taken, role, col) AS (
    SELECT feed, family, file_name, 0, coalesce(taken, []::VARCHAR[]), NULL::VARCHAR, NULL::VARCHAR FROM files
    UNION ALL
    SELECT feed, family, file_name, step,
           CASE WHEN col IS NULL THEN taken ELSE list_append(taken, col) END, role, col
    FROM (
        SELECT w.feed, w.family, w.file_name, r.step, w.taken, r.role,
               (SELECT c.col FROM candidates c
                WHERE c.feed = w.feed AND c.file_name = w.file_name AND c.step = r.step
                  AND NOT list_contains(w.taken, c.col)
                ORDER BY c.pos LIMIT 1) AS col
        FROM walk w JOIN rules r ON r.family = w.family AND r.step = w.step + 1
    )
),
roles AS (
    SELECT feed, family, file_name, role, col, false AS by_header FROM walk WHERE step > 0 AND col IS NOT NULL
    UNION ALL
    SELECT feed, family, file_name, col AS role, col, true FROM header_cols
),
role_flags AS (
    SELECT r.feed, r.family, r.file_name, r.role, r.col, r.by_header,
           (SELECT p.passes FROM profile p WHERE p.feed = r.feed AND p.file_name = r.file_name
                AND p.col = r.col AND p.rule_role = r.role) AS passed
    FROM roles r
),
role_cells AS (
    SELECT c.feed, c.family, c.file_name, c.line_no, rf.role, rf.by_header, rf.passed, c.raw, c.v, c.parsed
    FROM tested c JOIN role_flags rf ON rf.feed = c.feed AND rf.file_name = c.file_name AND rf.col = c.col
),
line_roles AS (
    SELECT l.feed, l.file_name, l.line_no, l.landed_at,
        max(rc.v) FILTER (WHERE rc.role = 'client_id') AS client_id,
        max(rc.raw) FILTER (WHERE rc.role = 'client_id') AS client_id_raw,
        max(rc.raw) FILTER (WHERE rc.role = 'invoice_id') AS invoice_id_raw,
        max(rc.raw) FILTER (WHERE rc.role = 'client_name') AS name_raw,
        bool_or(rc.role = 'client_id' AND NOT rc.by_header) AS client_id_by_test,
        max(rc.v) FILTER (WHERE rc.role = 'invoice_id') AS invoice_id,
        bool_or(rc.role = 'invoice_id' AND NOT rc.by_header) AS invoice_id_by_test,
        max(rc.v) FILTER (WHERE rc.role = 'client_name') AS name_value,
        bool_or(rc.role = 'client_name' AND coalesce(rc.passed, false)) AS name_passed,
        max(rc.v) FILTER (WHERE rc.role = 'status') AS status_value,
        bool_or(rc.role = 'status' AND coalesce(rc.passed, false)) AS status_passed,
        max(rc.parsed) FILTER (WHERE rc.role = 'start_date') AS start_date,
        max(rc.raw) FILTER (WHERE rc.role = 'tier') AS tier,
        max(rc.v) FILTER (WHERE rc.role = 'subtotal') AS subtotal_value,
        max(rc.v) FILTER (WHERE rc.role = 'tax') AS tax_value,
        max(rc.v) FILTER (WHERE rc.role = 'total') AS total_value,
        max(rc.v) FILTER (WHERE rc.role = 'shipment_type') AS shipment_value,
        bool_or(rc.role = 'shipment_type' AND coalesce(rc.passed, false)) AS shipment_passed
    FROM lines l LEFT JOIN role_cells rc ON rc.feed = l.feed AND rc.file_name = l.file_name AND rc.line_no = l.line_no
    GROUP BY l.feed, l.file_name, l.line_no, l.landed_at
),
judged AS (
    SELECT *,
        coalesce(client_id_by_test, false) AND NOT coalesce(regexp_full_match(client_id, '[A-Z][0-9]{5}'), false) AS bad_client_id,
        coalesce(invoice_id_by_test, false) AND NOT coalesce(regexp_full_match(invoice_id, 'INV-[A-Z0-9]{7}'), false) AS bad_invoice_id,
        coalesce(name_passed, false) AND NOT coalesce(regexp_full_match(name_value, '[A-Za-z''-]+ [A-Za-z''-]+'), false) AS bad_name
    FROM line_roles
),
std_clients AS (
    SELECT file_name, line_no, client_id,
        CASE WHEN name_passed THEN regexp_replace(array_to_string(list_transform(
                 regexp_extract_all(lower(name_value), '[a-z]+[^a-z]?|[^a-z]'),
                 lambda piece: upper(piece[1]) || piece[2:]), ''), '[^A-Za-z ]', '', 'g')
             ELSE name_value END AS client_name,
        CASE WHEN status_passed THEN CASE WHEN lower(status_value) IN ('active', 'y') THEN 'ACTIVE'
                                          WHEN lower(status_value) IN ('inactive', 'n') THEN 'INACTIVE' END
             ELSE status_value END AS status,
        start_date, tier
    FROM judged
    WHERE feed LIKE 'client_feed_%' AND NOT bad_client_id AND NOT bad_name
),
std_invoices AS (
    SELECT file_name, line_no, landed_at, invoice_id, client_id, start_date,
        CASE WHEN regexp_full_match(subtotal_value, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(subtotal_value, '[0-9]+')) <= 16
             THEN round(CAST(subtotal_value AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) END AS subtotal,
        CASE WHEN regexp_full_match(tax_value, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(tax_value, '[0-9]+')) <= 16
             THEN round(CAST(tax_value AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) END AS tax,
        CASE WHEN regexp_full_match(total_value, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(total_value, '[0-9]+')) <= 16
             THEN round(CAST(total_value AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) END AS total,
        CASE WHEN shipment_passed THEN CASE WHEN shipment_value IN ('2DAY', 'GROUND', 'FREIGHT', 'EXPRESS') THEN shipment_value END
             ELSE shipment_value END AS shipment_type
    FROM judged
    WHERE feed LIKE 'invoice_feed_%' AND NOT bad_invoice_id AND NOT bad_client_id AND NOT bad_name
),
merged_clients AS (
    SELECT client_id,
        first(client_name ORDER BY file_name, line_no) FILTER (WHERE client_name IS NOT NULL) AS client_name,
        first(status ORDER BY file_name, line_no) FILTER (WHERE status IS NOT NULL) AS status,
        first(start_date ORDER BY file_name, line_no) FILTER (WHERE start_date IS NOT NULL) AS start_date,
        first(tier ORDER BY file_name, line_no) FILTER (WHERE tier IS NOT NULL) AS tier
    FROM std_clients WHERE client_id IS NOT NULL GROUP BY client_id
),
merged_invoices AS (
    SELECT invoice_id,
        first(client_id ORDER BY file_name, line_no) FILTER (WHERE client_id IS NOT NULL) AS client_id,
        first(start_date ORDER BY file_name, line_no) FILTER (WHERE start_date IS NOT NULL) AS start_date,
        first(subtotal ORDER BY file_name, line_no) FILTER (WHERE subtotal IS NOT NULL) AS subtotal,
        first(tax ORDER BY file_name, line_no) FILTER (WHERE tax IS NOT NULL) AS tax,
        first(total ORDER BY file_name, line_no) FILTER (WHERE total IS NOT NULL) AS total,
        first(shipment_type ORDER BY file_name, line_no) FILTER (WHERE shipment_type IS NOT NULL) AS shipment_type
    FROM std_invoices GROUP BY invoice_id
),
model AS (
    SELECT i.client_id, c.client_name, i.invoice_id, i.start_date, i.total, i.shipment_type
    FROM merged_invoices i LEFT JOIN merged_clients c ON c.client_id = i.client_id
),
billed AS (
    SELECT *, CASE shipment_type WHEN 'GROUND' THEN 0.80 WHEN 'FREIGHT' THEN 0.70 WHEN '2DAY' THEN 0.50
                                 ELSE 1.00 END::DECIMAL(3, 2) AS rate,
              CASE CASE WHEN shipment_type = 'EXPRESS' THEN 'GROUND' ELSE shipment_type END
                   WHEN 'GROUND' THEN 0.80 WHEN 'FREIGHT' THEN 0.70 WHEN '2DAY' THEN 0.50
                   ELSE 1.00 END::DECIMAL(3, 2) AS reclass_rate
    FROM model WHERE client_id IS NOT NULL AND client_name IS NOT NULL
)
