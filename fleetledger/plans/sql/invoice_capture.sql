-- Counter drafts validated in capture order, with base, tax and reject reason.
WITH d AS (
    SELECT invoice_id, CAST(rntl_mvnr AS VARCHAR) AS contract, capturado_at,
           CAST(monto_counter + monto_prepagado AS DECIMAL(18,2)) AS total, monto_prepagado AS prepaid
    FROM invoices
), v AS (
    SELECT *, CASE WHEN total IS NULL OR total <= 0 THEN 'NON_POSITIVE'
                   WHEN contract IS NULL OR NOT regexp_full_match(contract, '[0-9]+') THEN 'BAD_CONTRACT' END AS r0
    FROM d
), f AS (
    SELECT *, row_number() OVER (PARTITION BY CASE WHEN r0 IS NULL THEN contract END ORDER BY capturado_at, invoice_id) AS k FROM v
)
SELECT invoice_id, total, CAST(round(total / 1.19, 2) AS DECIMAL(18,2)) AS base,
       CAST(total - CAST(round(total / 1.19, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS tax, prepaid > 0 AS is_prepaid,
       coalesce(r0, CASE WHEN k > 1 THEN 'DUPLICATE' END) AS reject_reason
FROM f
