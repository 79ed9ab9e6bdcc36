-- USD charge lines per category with share of the total.
WITH l AS /*include:_category_lines*/, a AS (
    SELECT category, count(*) AS lines, count(DISTINCT doc) AS contracts, CAST(sum(value_usd) AS DECIMAL(28,2)) AS amount_usd
    FROM l GROUP BY 1
)
SELECT category, lines, contracts, amount_usd,
       CASE WHEN sum(amount_usd) OVER () <> 0 THEN round(100.0 * amount_usd / sum(amount_usd) OVER (), 2) END AS share_pct
FROM a
