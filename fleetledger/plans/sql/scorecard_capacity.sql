-- Capacity scorecard over the 30 days up to 2026-11-01.
WITH c AS /*include:daily_branch_close*/, d AS (
    SELECT day, sum(fleet) AS fleet, sum(rented) AS rented, sum(net_available) AS net_available
    FROM c GROUP BY day
), o AS (
    SELECT *, round(100.0 * rented / CASE WHEN fleet = 0 THEN 1 ELSE fleet END, 2) AS occ
    FROM d WHERE day BETWEEN DATE '2026-10-02' AND DATE '2026-11-01'
), a AS (
    SELECT count(*) AS n, sum(rented) AS r, sum(fleet) AS f, count_if(net_available = 0) AS z, count_if(occ < 70) AS u FROM o
), v AS (
    SELECT CASE WHEN f <> 0 THEN round(100.0 * r / f, 1) END AS util,
           CASE WHEN n <> 0 THEN round(z * 30.0 / n, 1) END AS zero,
           CASE WHEN n <> 0 THEN round(u * 30.0 / n, 1) END AS under FROM a
)
SELECT 'UTILIZATION' AS kpi, CAST(util AS DOUBLE) AS value,
       CASE WHEN util IS NULL THEN 'gray' WHEN util BETWEEN 80 AND 88 THEN 'green' WHEN util BETWEEN 70 AND 92 THEN 'yellow' ELSE 'red' END AS light FROM v
UNION ALL
SELECT 'ZERO_AVAILABILITY', CAST(zero AS DOUBLE),
       CASE WHEN zero IS NULL THEN 'gray' WHEN zero <= 4 THEN 'green' WHEN zero <= 7 THEN 'yellow' ELSE 'red' END FROM v
UNION ALL
SELECT 'UNDER_70', CAST(under AS DOUBLE),
       CASE WHEN under IS NULL THEN 'gray' WHEN under <= 6 THEN 'green' WHEN under <= 10 THEN 'yellow' ELSE 'red' END FROM v
