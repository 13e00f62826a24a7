-- Distinct header layouts of readable landing files with their file and data-line counts.
WITH readable AS (
    SELECT file_name,
           CASE WHEN contains(file_name, 'clients_') THEN 'clients' ELSE 'invoices' END AS family
    FROM landing_files
    WHERE contains(file_name, '.csv') AND (contains(file_name, 'clients_') OR contains(file_name, 'invoices_'))
      AND NOT is_dir AND size_bytes > 0
), headers AS (
    SELECT r.family, l.file_name, l.line AS header
    FROM landing_lines l JOIN readable r USING (file_name) WHERE l.line_no = 1
), counts AS (
    SELECT file_name, count(*) AS n FROM landing_lines WHERE line_no > 1 AND line <> '' GROUP BY file_name
)
SELECT h.family, h.header, string_split(h.header, ',') AS column_names,
       count(*)::BIGINT AS n_files, coalesce(sum(c.n), 0)::BIGINT AS n_lines
FROM headers h LEFT JOIN counts c USING (file_name)
GROUP BY h.family, h.header
