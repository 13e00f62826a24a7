-- after: billing_model
answer AS (SELECT * FROM model)
SELECT * FROM answer
