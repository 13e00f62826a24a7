-- after: billing_model
answer AS (
    SELECT file_name, col AS column_name, t.test, t.share
    FROM shares, LATERAL (VALUES ('client_id', s_client_id), ('invoice_id', s_invoice_id), ('name', s_name),
                                  ('status', s_status), ('date', s_date), ('shipment', s_shipment),
                                  ('usd', s_usd), ('usd_exact', s_usd_exact)) t(test, share))
SELECT * FROM answer
