-- Rentals, revenue, utilisation and yield per month of the daily close.
WITH c AS /*include:daily_branch_close*/, m AS (
    SELECT strftime(day, '%Y-%m') AS month, sum(handovers) AS rentals, sum(revenue_local) AS rev,
           sum(rented) AS rented, sum(fleet) AS fleet
    FROM c GROUP BY 1
)
SELECT month, CAST(rentals AS BIGINT) AS rentals, CAST(rev AS DECIMAL(28,0)) AS revenue_local,
       CASE WHEN fleet <> 0 THEN round(100.0 * rented / fleet, 1) END AS utilization_pct,
       CAST(CASE WHEN fleet <> 0 THEN round(rev / fleet, 0) END AS DECIMAL(28,0)) AS yield_local
FROM m
