-- after: billing_model
answer AS (
    SELECT invoice_id, client_id, shipment_type,
           CASE WHEN shipment_type = 'EXPRESS' THEN 'GROUND' ELSE shipment_type END AS new_shipment_type, total
    FROM model)
SELECT invoice_id, client_id, shipment_type, new_shipment_type, total,
       (total * CASE new_shipment_type WHEN 'GROUND' THEN 0.80 WHEN 'FREIGHT' THEN 0.70 WHEN '2DAY' THEN 0.50
                     ELSE 1.00 END::DECIMAL(3, 2))::DECIMAL(38, 3) AS new_total
FROM answer
