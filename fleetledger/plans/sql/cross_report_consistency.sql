-- Net per branch from contract summaries against the priced charge lines.
WITH r AS /*include:_report_rows*/, p AS /*include:_priced*/, s AS (
    SELECT brnc_code_handover AS b, sum(gross_usd - discount_usd) AS s FROM r GROUP BY 1
), pc AS (SELECT chra_mvnr, sum(line_usd) AS l FROM p GROUP BY 1), l AS (
    SELECT r.brnc_code_handover AS b, sum(pc.l) - sum(coalesce(r.discount_usd, 0)) AS l
    FROM pc JOIN r ON r.rntl_mvnr = pc.chra_mvnr GROUP BY 1
), u AS (SELECT b, s, NULL AS l FROM s UNION ALL SELECT b, NULL, l FROM l), m AS (
    SELECT b, coalesce(sum(s), 0) AS s, coalesce(sum(l), 0) AS l FROM u GROUP BY b
)
SELECT b AS brnc_code, CAST(s AS DECIMAL(28,2)) AS summary_net_usd, CAST(l AS DECIMAL(28,2)) AS lines_net_usd,
       CAST(l - s AS DECIMAL(28,2)) AS difference
FROM m
