-- Per bucket and charge code of the priced lines.
WITH p AS /*include:_priced*/
SELECT bucket, chra_chco, count(DISTINCT chra_mvnr) AS contracts, count(*) AS lines,
       CAST(sum(counter_usd) AS DECIMAL(28,2)) AS counter_usd, CAST(sum(prepaid_usd) AS DECIMAL(28,2)) AS prepaid_usd,
       CAST(sum(line_usd) AS DECIMAL(28,2)) AS total_usd,
       coalesce(chra_chco IN ('AD', 'BF', 'LD', 'BS', 'UP', 'CS', 'BC', 'PF', 'SL'), false) AS commissionable
FROM p GROUP BY bucket, chra_chco
