-- Advisors by net revenue with running share of the total.
WITH r AS /*include:_report_rows*/, a AS (
    SELECT oprt_bed, count(*) AS rentals, CAST(sum(net_usd) AS DECIMAL(28,2)) AS net_usd,
           CAST(sum(base_usd) AS DECIMAL(28,2)) AS base_usd, CAST(sum(extras_usd) AS DECIMAL(28,2)) AS extras_usd,
           CAST(sum(rntl_rental_days) AS BIGINT) AS days
    FROM r WHERE oprt_bed IS NOT NULL GROUP BY 1
)
SELECT oprt_bed, CAST(row_number() OVER (ORDER BY net_usd DESC NULLS LAST, oprt_bed) AS INTEGER) AS rank,
       rentals, net_usd, base_usd, extras_usd, CAST(round(net_usd / rentals, 2) AS DECIMAL(28,2)) AS avg_ticket_usd, days,
       CASE WHEN base_usd + extras_usd <> 0 THEN round(100.0 * extras_usd / (base_usd + extras_usd), 2) END AS extras_pct,
       round(100.0 * sum(net_usd) OVER (ORDER BY net_usd DESC NULLS LAST, oprt_bed ROWS UNBOUNDED PRECEDING)
             / sum(net_usd) OVER (), 2) AS cumulative_share_pct
FROM a
