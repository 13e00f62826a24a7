-- Files read and skipped per family, both families always present.
WITH routed AS (
    SELECT CASE WHEN contains(file_name, '.csv') AND contains(file_name, 'clients_') THEN 'clients'
                WHEN contains(file_name, '.csv') AND contains(file_name, 'invoices_') THEN 'invoices'
           END AS family,
           CASE WHEN is_dir THEN 'unreadable' WHEN size_bytes = 0 THEN 'empty' ELSE 'read' END AS status
    FROM landing_files
), families(family) AS (VALUES ('clients'), ('invoices'))
SELECT f.family,
       count(r.family) FILTER (WHERE r.status = 'read')::BIGINT AS files_read,
       count(r.family) FILTER (WHERE r.status IN ('empty', 'unreadable'))::BIGINT AS files_skipped
FROM families f LEFT JOIN routed r ON r.family = f.family
GROUP BY f.family
