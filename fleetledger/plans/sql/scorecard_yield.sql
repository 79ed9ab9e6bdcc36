-- Yield scorecard: the 30 days up to 2026-11-01 against the same days a year earlier.
WITH c AS /*include:daily_branch_close*/, a AS (
    SELECT sum(CASE WHEN day BETWEEN DATE '2026-10-02' AND DATE '2026-11-01' THEN revenue_local END) AS rev,
           sum(CASE WHEN day BETWEEN DATE '2026-10-02' AND DATE '2026-11-01' THEN fleet END) AS fleet,
           sum(CASE WHEN day BETWEEN DATE '2026-10-02' AND DATE '2026-11-01' THEN handovers END) AS hand,
           sum(CASE WHEN day BETWEEN DATE '2025-10-02' AND DATE '2025-11-01' THEN revenue_local END) AS prev,
           sum(CASE WHEN day BETWEEN DATE '2025-10-02' AND DATE '2025-11-01' THEN fleet END) AS pfleet
    FROM c
), v AS (
    SELECT CASE WHEN fleet <> 0 THEN round(rev / fleet, 0) END AS rpfd,
           CASE WHEN hand <> 0 THEN round(rev / hand, 0) END AS ticket,
           round(100.0 * ((CAST(rev AS DOUBLE) / nullif(fleet, 0)) / nullif(CAST(prev AS DOUBLE) / nullif(pfleet, 0), 0)) - 100.0, 1) AS chg
    FROM a
)
SELECT 'REVENUE_PER_FLEET_DAY' AS kpi, CAST(rpfd AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS light FROM v
UNION ALL SELECT 'TICKET', CAST(ticket AS DOUBLE), NULL FROM v
UNION ALL SELECT 'YIELD_CHANGE', CAST(chg AS DOUBLE),
       CASE WHEN chg IS NULL THEN 'gray' WHEN chg >= 0 THEN 'green' WHEN chg >= -5 THEN 'yellow' ELSE 'red' END FROM v
