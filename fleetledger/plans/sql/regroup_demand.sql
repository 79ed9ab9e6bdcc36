-- Demand per year rolled up to branch and class, branch, class and year alone.
WITH d AS /*include:demand_by_branch_class*/, g AS (
    SELECT year, brnc_code, vhgr_crs, grouping(brnc_code) AS gb, grouping(vhgr_crs) AS gc,
           sum(total) AS total, sum(served) AS served
    FROM d GROUP BY GROUPING SETS ((year, brnc_code, vhgr_crs), (year, brnc_code), (year, vhgr_crs), (year))
)
SELECT year, CASE WHEN gb = 0 AND gc = 0 THEN 'BRANCH_CLASS' WHEN gb = 0 THEN 'BRANCH' WHEN gc = 0 THEN 'CLASS' ELSE 'YEAR' END AS grouping,
       brnc_code, vhgr_crs, CAST(total AS BIGINT) AS total, CAST(served AS BIGINT) AS served,
       round(100.0 * served / total, 2) AS served_pct, round(100.0 * (total - served) / total, 2) AS cancel_rate_pct
FROM g
