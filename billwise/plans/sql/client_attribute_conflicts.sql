-- after: billing_model
attr AS (
    SELECT client_id, file_name, line_no, a.attribute, a.value
    FROM std_clients, LATERAL (VALUES ('client_name', client_name), ('status', status),
                                      ('start_date', strftime(start_date, '%Y-%m-%d')), ('tier', tier)) a(attribute, value)
    WHERE client_id IS NOT NULL AND a.value IS NOT NULL),
answer AS (
    SELECT client_id, attribute, count(DISTINCT value)::BIGINT AS n_values,
           first(value ORDER BY file_name, line_no) AS kept
    FROM attr GROUP BY client_id, attribute HAVING count(DISTINCT value) >= 2)
SELECT * FROM answer
