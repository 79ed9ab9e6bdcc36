-- Utilisation of 2025 per branch and month as a ratio of sums.
WITH u AS /*include:monthly_utilization*/, s AS (
    SELECT brnc_code, month(month) AS m, sum(rented_days) AS r, sum(capacity_days) AS c
    FROM u WHERE year(month) = 2025 GROUP BY ALL
), v AS (
    SELECT brnc_code, m, CASE WHEN c > 0 THEN round(100.0 * r / c, 2) END AS p FROM s
)
SELECT brnc_code,
       max(CASE WHEN m = 1 THEN p END) AS m01, max(CASE WHEN m = 2 THEN p END) AS m02, max(CASE WHEN m = 3 THEN p END) AS m03,
       max(CASE WHEN m = 4 THEN p END) AS m04, max(CASE WHEN m = 5 THEN p END) AS m05, max(CASE WHEN m = 6 THEN p END) AS m06,
       max(CASE WHEN m = 7 THEN p END) AS m07, max(CASE WHEN m = 8 THEN p END) AS m08, max(CASE WHEN m = 9 THEN p END) AS m09,
       max(CASE WHEN m = 10 THEN p END) AS m10, max(CASE WHEN m = 11 THEN p END) AS m11, max(CASE WHEN m = 12 THEN p END) AS m12
FROM v GROUP BY brnc_code
