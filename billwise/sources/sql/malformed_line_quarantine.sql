-- Data lines of readable landing files with more CSV fields than their header.
WITH readable AS (
    SELECT file_name FROM landing_files
    WHERE contains(file_name, '.csv') AND (contains(file_name, 'clients_') OR contains(file_name, 'invoices_'))
      AND NOT is_dir AND size_bytes > 0
), headers AS (
    SELECT l.file_name, len(string_split(l.line, ','))::INT AS n_expected
    FROM landing_lines l JOIN readable r USING (file_name) WHERE l.line_no = 1
), data AS (
    SELECT l.file_name, l.line_no, l.line, h.n_expected,
           -- Drop quoted sections (commas inside them do not split), then count commas.
           (length(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'))
            - length(replace(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1)::INT AS n_fields
    FROM landing_lines l JOIN headers h USING (file_name)
    WHERE l.line_no > 1 AND l.line <> ''
)
SELECT file_name, line_no, line, n_fields, n_expected FROM data WHERE n_fields > n_expected
