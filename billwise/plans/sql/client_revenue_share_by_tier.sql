-- after: billing_model
tiers AS (
    SELECT client_id, lower(CASE WHEN trim(tier) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
                                 THEN trim(tier) END) AS tier
    FROM merged_clients),
months AS (
    SELECT strftime(b.start_date, '%Y-%m') AS year_month, t.tier,
           coalesce(sum(b.total), 0)::DECIMAL(38, 2) AS total
    FROM billed b JOIN tiers t ON t.client_id = b.client_id
    WHERE b.start_date IS NOT NULL GROUP BY ALL)
SELECT year_month, tier, total,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY year_month), 0)::DOUBLE AS share
FROM months
