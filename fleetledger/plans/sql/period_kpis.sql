-- Period totals from the daily close, October 2026.
WITH c AS /*include:daily_branch_close*/, p AS (
    SELECT * FROM c WHERE day BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
), a AS (
    SELECT sum(revenue_local) AS rev, coalesce(sum(handovers), 0) AS rentals, coalesce(sum(returns), 0) AS returns,
           count(DISTINCT day) AS active_days, count(DISTINCT brnc_code) AS active_branches,
           avg(CASE WHEN fleet > 0 THEN 100.0 * rented / fleet END) AS occ
    FROM p
)
SELECT CAST(rev AS DECIMAL(28,0)) AS revenue_local, CAST(rentals AS BIGINT) AS rentals, CAST(returns AS BIGINT) AS returns,
       active_days, active_branches,
       CAST(CASE WHEN rentals <> 0 THEN round(rev / rentals, 0) END AS DECIMAL(28,0)) AS ticket_local,
       CASE WHEN rentals <> 0 THEN round(returns / rentals, 4) END AS returns_per_rental,
       CASE WHEN active_days <> 0 THEN round(rentals / active_days, 2) END AS rentals_per_day,
       round(occ, 2) AS mean_occupancy_pct
FROM a
