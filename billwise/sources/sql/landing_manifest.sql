-- Family and read status of every landing-folder entry.
WITH routed AS (
    SELECT file_name, is_dir, size_bytes,
           CASE WHEN contains(file_name, '.csv') AND contains(file_name, 'clients_') THEN 'clients'
                WHEN contains(file_name, '.csv') AND contains(file_name, 'invoices_') THEN 'invoices'
           END AS family
    FROM landing_files
)
SELECT file_name, family,
       CASE WHEN family IS NULL THEN 'ignored'
            WHEN is_dir THEN 'unreadable'
            WHEN size_bytes = 0 THEN 'empty'
            ELSE 'read' END AS status
FROM routed
