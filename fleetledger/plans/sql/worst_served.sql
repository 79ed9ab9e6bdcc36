-- The 15 groups with at least 50 reservations and the lowest served share.
WITH d AS /*include:demand_by_branch_class*/
SELECT year, brnc_code, vhgr_crs, total, served_pct,
       CAST(row_number() OVER (ORDER BY served_pct, total DESC, year, brnc_code, vhgr_crs) AS INTEGER) AS rank
FROM d WHERE total >= 50
ORDER BY served_pct, total DESC, year, brnc_code, vhgr_crs LIMIT 15
