-- Headline totals of billable USD contracts, all dates.
WITH r AS /*include:_report_rows*/, a AS (
    SELECT count(*) AS contracts, sum(rntl_rental_days) AS days, sum(base_usd) AS b, sum(extras_usd) AS x,
           sum(gross_usd) AS g, sum(discount_usd) AS d, sum(net_usd) AS n, sum(tax_usd) AS t, sum(total_usd) AS tt
    FROM r
)
SELECT contracts, CAST(days AS BIGINT) AS days, CAST(b AS DECIMAL(28,2)) AS base_usd, CAST(x AS DECIMAL(28,2)) AS extras_usd,
       CAST(g AS DECIMAL(28,2)) AS gross_usd, CAST(d AS DECIMAL(28,2)) AS discount_usd, CAST(n AS DECIMAL(28,2)) AS net_usd,
       CAST(t AS DECIMAL(28,2)) AS tax_usd, CAST(tt AS DECIMAL(28,2)) AS total_usd,
       CAST(CASE WHEN contracts <> 0 THEN round(n / contracts, 2) END AS DECIMAL(28,2)) AS avg_ticket_usd,
       CASE WHEN b + x <> 0 THEN round(100.0 * x / (b + x), 2) END AS extras_share_pct
FROM a
