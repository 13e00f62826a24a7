-- after: billing_model
answer AS (
    SELECT DISTINCT feed, file_name, line_no, c.role, c.raw AS raw_value
    FROM judged j JOIN role_cells c USING (feed, file_name, line_no)
    WHERE NOT j.bad_client_id AND NOT j.bad_invoice_id AND NOT j.bad_name AND c.by_header
      AND c.role IN ('client_id', 'invoice_id')
      AND NOT coalesce(regexp_full_match(c.v, CASE c.role WHEN 'client_id' THEN '[A-Z][0-9]{5}'
                                                          ELSE 'INV-[A-Z0-9]{7}' END), false))
SELECT * FROM answer
