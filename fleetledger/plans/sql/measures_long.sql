-- Headline measures as name-value rows.
WITH h AS /*include:revenue_headline*/
SELECT measure, CAST(round(value, 2) AS DECIMAL(28,2)) AS value FROM (
    UNPIVOT (SELECT base_usd, extras_usd, gross_usd, discount_usd, net_usd, tax_usd, total_usd, avg_ticket_usd,
                    CAST(extras_share_pct AS DECIMAL(28,6)) AS extras_share_pct FROM h)
    ON COLUMNS(*) INTO NAME measure VALUE value
)
