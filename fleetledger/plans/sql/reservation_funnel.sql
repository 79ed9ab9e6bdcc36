-- Reservation outcomes of October 2026 per handover day and in total.
WITH s AS (
    SELECT CAST(rsrv_handover_date AS DATE) AS day, rsrv_status AS st, rsrv_status_extended AS ext FROM reservations
    WHERE CAST(rsrv_handover_date AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
), a AS (
    SELECT day, count(*) AS total, count_if(st = 'Processed' AND ext = 'Invoice') AS processed,
           count_if(st = 'Cancelled' AND ext = 'Cancellation by Customer') AS cancel_customer,
           count_if(st = 'Cancelled' AND ext = 'Cancellation by Operator') AS cancel_operator,
           count_if(ext = 'No show') AS no_show, count_if(st = 'Open') AS open, count_if(st = 'Offer') AS offer
    FROM s GROUP BY ROLLUP (day)
)
SELECT day, total, processed, cancel_customer, cancel_operator, no_show, open, offer,
       cancel_customer + cancel_operator + no_show AS lost,
       round(100.0 * processed / total, 2) AS processed_pct,
       round(100.0 * (cancel_customer + cancel_operator + no_show) / total, 2) AS lost_pct
FROM a
