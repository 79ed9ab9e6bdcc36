-- Demand scorecard for the 30 days up to 2026-11-01.
WITH s AS (
    SELECT rsrv_status AS st, rsrv_status_extended AS ext FROM reservations
    WHERE CAST(rsrv_handover_date AS DATE) BETWEEN DATE '2026-10-02' AND DATE '2026-11-01'
), a AS (
    SELECT count(*) AS total, count_if(st = 'Processed' AND ext = 'Invoice') AS processed,
           count_if(st = 'Cancelled' AND ext = 'Cancellation by Operator') AS co, count_if(ext = 'No show') AS ns,
           count_if(st = 'Cancelled') AS cancelled, count_if(st = 'Offer') AS offer
    FROM s
), v AS (
    SELECT CASE WHEN total <> 0 THEN round(100.0 * processed / total, 1) END AS served,
           CASE WHEN total <> 0 THEN round(100.0 * (co + ns) / total, 1) END AS lost,
           CASE WHEN total - offer <> 0 THEN round(100.0 * cancelled / (total - offer), 1) END AS canc
    FROM a
)
SELECT 'SERVED' AS kpi, CAST(served AS DOUBLE) AS value,
       CASE WHEN served IS NULL THEN 'gray' WHEN served >= 95 THEN 'green' WHEN served >= 92 THEN 'yellow' ELSE 'red' END AS light FROM v
UNION ALL SELECT 'LOST', CAST(lost AS DOUBLE),
       CASE WHEN lost IS NULL THEN 'gray' WHEN lost <= 3 THEN 'green' WHEN lost <= 5 THEN 'yellow' ELSE 'red' END FROM v
UNION ALL SELECT 'CANCELLED', CAST(canc AS DOUBLE),
       CASE WHEN canc IS NULL THEN 'gray' WHEN canc <= 4 THEN 'green' WHEN canc <= 6 THEN 'yellow' ELSE 'red' END FROM v
