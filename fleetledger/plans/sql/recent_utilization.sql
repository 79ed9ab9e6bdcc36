-- The newest monthly utilisation rows with branch names.
WITH u AS /*include:monthly_utilization*/, n AS (
    SELECT *, row_number() OVER (ORDER BY month DESC, brnc_code NULLS LAST, vhgr_crs NULLS LAST) AS position FROM u
)
SELECT n.month, n.brnc_code, n.vhgr_crs, CAST(n.position AS INTEGER) AS position, b.brnc_name AS branch, n.rented_days, n.capacity_days, n.utilization_pct
FROM n LEFT JOIN branches b ON b.brnc_code = n.brnc_code WHERE n.position <= 30
