-- after: billing_model
totals AS (
    SELECT client_id, client_name, coalesce(sum(total), 0)::DECIMAL(38, 2) AS total
    FROM billed GROUP BY client_id, client_name),
ranked AS (
    SELECT row_number() OVER w AS position, *, (sum(total) OVER w)::DECIMAL(38, 2) AS cumulative_total,
           sum(total) OVER () AS everything
    FROM totals WINDOW w AS (ORDER BY total DESC, client_id ROWS UNBOUNDED PRECEDING))
SELECT position, client_id, client_name, total, cumulative_total,
       CASE WHEN everything <> 0 THEN cumulative_total::DOUBLE / everything::DOUBLE END AS cumulative_share
FROM ranked
