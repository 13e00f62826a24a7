-- after: billing_model
edges AS (
    SELECT DISTINCT client_id, client_name FROM std_clients WHERE client_id IS NOT NULL AND client_name IS NOT NULL),
links AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM edges a JOIN edges b USING (client_name)),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
answer AS (
    SELECT a AS client_id, min(b) AS group_id, count(DISTINCT b)::BIGINT AS group_size FROM reach GROUP BY a)
SELECT * FROM answer WHERE group_size >= 2
