-- Commission base per handover advisor from pure counter sales of commissionable codes.
WITH p AS /*include:_priced*/, a AS (
    SELECT oprt_bed, count(DISTINCT chra_mvnr) AS contracts, count_if(counter_usd > 0) AS counter_lines,
           CAST(sum(CASE WHEN chra_chco IN ('AD', 'BF', 'LD', 'BS', 'UP', 'CS', 'BC', 'PF', 'SL')
                          AND counter_usd > 0.01 AND prepaid_usd < 0.01 THEN counter_usd END) AS DECIMAL(28,2)) AS base_usd,
           CAST(sum(counter_usd) AS DECIMAL(28,2)) AS counter_total_usd
    FROM p GROUP BY oprt_bed
)
SELECT a.oprt_bed,
       CASE WHEN a.oprt_bed IS NULL THEN 'Sin asesor'
            WHEN ad.codigo_silver IS NULL THEN 'Asesor ' || CAST(a.oprt_bed AS VARCHAR)
            ELSE concat_ws(' ', trim(ad.nombres), trim(ad.apellidos)) END AS name,
       a.contracts, a.counter_lines, a.base_usd, a.counter_total_usd,
       CASE WHEN a.counter_total_usd <> 0 THEN round(100.0 * a.base_usd / a.counter_total_usd, 2) END AS base_pct,
       CAST(round(a.base_usd * 1.19, 2) AS DECIMAL(28,2)) AS base_with_tax_usd
FROM a LEFT JOIN advisors ad ON ad.codigo_silver = a.oprt_bed
