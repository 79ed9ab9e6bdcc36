-- The 20 charge codes with the largest USD amount; shares of those 20.
WITH l AS /*include:_category_lines*/, a AS (
    SELECT code, CAST(sum(value_usd) AS DECIMAL(28,2)) AS amount_usd, count(*) AS lines
    FROM l WHERE code IS NOT NULL GROUP BY 1 ORDER BY amount_usd DESC, code LIMIT 20
)
SELECT code, CAST(row_number() OVER (ORDER BY amount_usd DESC, code) AS INTEGER) AS rank, amount_usd, lines,
       round(100.0 * amount_usd / sum(amount_usd) OVER (), 2) AS share_pct
FROM a
