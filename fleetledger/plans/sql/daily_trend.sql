-- Rentals, returns and revenue per day and branch, October 2026.
WITH c AS /*include:daily_branch_close*/
SELECT day, brnc_code, CAST(sum(handovers) AS BIGINT) AS rentals, CAST(sum(returns) AS BIGINT) AS returns,
       CAST(sum(revenue_local) AS DECIMAL(28,0)) AS revenue_local
FROM c WHERE day BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' GROUP BY day, brnc_code
