-- after: billing_model
scenarios(scenario, ground, freight, twoday) AS (VALUES
    ('default', 0.80, 0.70, 0.50), ('steep', 0.40, 0.30, 0.20), ('mild', 0.90, 0.85, 0.75)),
priced AS (
    SELECT s.scenario, b.client_id, b.client_name, b.total,
           b.total * (CASE CASE WHEN b.shipment_type = 'EXPRESS' THEN 'GROUND' ELSE b.shipment_type END
                      WHEN 'GROUND' THEN s.ground WHEN 'FREIGHT' THEN s.freight WHEN '2DAY' THEN s.twoday
                      ELSE 1.00 END)::DECIMAL(3, 2) AS new_total
    FROM billed b CROSS JOIN scenarios s),
sums AS (
    SELECT scenario, client_id, client_name, coalesce(sum(total), 0)::DECIMAL(38, 3) AS old_total,
           coalesce(sum(new_total), 0)::DECIMAL(38, 3) AS discounted_total
    FROM priced GROUP BY scenario, client_id, client_name),
answer AS (
    SELECT scenario, client_id, client_name, old_total, discounted_total,
           (old_total - discounted_total)::DECIMAL(38, 3) AS savings,
           CASE WHEN old_total <> 0 THEN (old_total - discounted_total)::DOUBLE / old_total::DOUBLE * 100 END AS percent_savings
    FROM sums)
SELECT * FROM answer
