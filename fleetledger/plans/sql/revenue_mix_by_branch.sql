-- Base and extras per handover branch of billable USD contracts.
WITH r AS /*include:_report_rows*/, a AS (
    SELECT brnc_code_handover AS brnc_code, count(*) AS rentals,
           CAST(coalesce(sum(base_usd), 0) AS DECIMAL(28,2)) AS base_usd, CAST(coalesce(sum(extras_usd), 0) AS DECIMAL(28,2)) AS extras_usd
    FROM r GROUP BY 1
)
SELECT brnc_code, rentals, base_usd, extras_usd,
       CASE WHEN base_usd + extras_usd <> 0 THEN round(100.0 * extras_usd / (base_usd + extras_usd), 2) END AS extras_pct,
       CAST(round((base_usd + extras_usd) / rentals, 2) AS DECIMAL(28,2)) AS per_rental_usd
FROM a
