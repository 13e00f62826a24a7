-- after: billing_model
answer AS (
    SELECT s.invoice_id, count(*)::BIGINT AS versions, min(s.total) AS min_total, max(s.total) AS max_total,
           any_value(m.total) AS kept_total
    FROM std_invoices s JOIN merged_invoices m ON m.invoice_id = s.invoice_id
    GROUP BY s.invoice_id HAVING count(DISTINCT s.total) >= 2)
SELECT * FROM answer
