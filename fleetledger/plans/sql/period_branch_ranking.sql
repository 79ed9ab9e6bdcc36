-- Branches ranked by October 2026 revenue; idle branches with zeros.
WITH c AS /*include:daily_branch_close*/, p AS (
    SELECT brnc_code, sum(revenue_local) AS rev, sum(handovers) AS rent, count_if(handovers > 0) AS act,
           avg(CASE WHEN fleet > 0 THEN 100.0 * rented / fleet END) AS occ
    FROM c WHERE day BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' GROUP BY brnc_code
), b AS (
    SELECT b.brnc_code, b.brnc_name, CAST(coalesce(p.rev, 0) AS DECIMAL(28,0)) AS revenue_local,
           CAST(coalesce(p.rent, 0) AS BIGINT) AS rentals, CAST(coalesce(p.act, 0) AS BIGINT) AS active_days,
           round(p.occ, 2) AS mean_occupancy_pct
    FROM branches b LEFT JOIN p ON p.brnc_code = b.brnc_code
)
SELECT brnc_code, brnc_name, CAST(row_number() OVER (ORDER BY revenue_local DESC, brnc_code) AS INTEGER) AS rank,
       revenue_local, rentals, active_days, mean_occupancy_pct
FROM b
