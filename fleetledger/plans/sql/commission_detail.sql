-- Commission-base lines of the advisor with the largest commission base.
WITH p AS /*include:_priced*/, base AS (
    SELECT * FROM p WHERE chra_chco IN ('AD', 'BF', 'LD', 'BS', 'UP', 'CS', 'BC', 'PF', 'SL')
                      AND counter_usd > 0.01 AND prepaid_usd < 0.01
), best AS (
    SELECT oprt_bed FROM base WHERE oprt_bed IS NOT NULL GROUP BY oprt_bed
    ORDER BY sum(counter_usd) DESC NULLS LAST, oprt_bed LIMIT 1
)
SELECT chra_mvnr, chra_pos, chra_chco, counter_usd, CAST(round(counter_usd * 1.19, 2) AS DECIMAL(18,2)) AS counter_with_tax_usd
FROM base WHERE oprt_bed = (SELECT oprt_bed FROM best)
