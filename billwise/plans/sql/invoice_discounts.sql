-- after: billing_model
answer AS (
    SELECT invoice_id, client_id, shipment_type, total,
           CASE shipment_type WHEN 'GROUND' THEN 0.80 WHEN 'FREIGHT' THEN 0.70 WHEN '2DAY' THEN 0.50
                ELSE 1.00 END::DECIMAL(3, 2) AS rate
    FROM model)
SELECT invoice_id, client_id, shipment_type, total, rate, (total * rate)::DECIMAL(38, 3) AS discounted_total FROM answer
