-- Header main and secondary revenue per handover day of October 2026.
WITH a AS (
    SELECT CAST(rntl_handover_date AS DATE) AS day, round(sum(rntl_revenue_main_local), 0) AS m,
           round(sum(rntl_revenue_secondary_local), 0) AS s
    FROM rentals WHERE CAST(rntl_handover_date AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' GROUP BY 1
)
SELECT day, CAST(m AS DECIMAL(28,0)) AS main_local, CAST(s AS DECIMAL(28,0)) AS secondary_local,
       CASE WHEN m + s <> 0 THEN round(100.0 * s / (m + s), 2) END AS extras_share_pct
FROM a
