-- Open invoices against the expected local total of their USD contract.
WITH d AS (
    SELECT CAST(unnest(generate_series(vigenciadesde, vigenciahasta, INTERVAL 1 DAY)) AS DATE) AS day, valor
    FROM fx_rates WHERE vigenciahasta >= vigenciadesde
), sib AS (SELECT rntl_mvnr, count(*) - 1 AS s FROM invoices WHERE rntl_mvnr IS NOT NULL GROUP BY 1), j AS (
    SELECT i.invoice_id, i.rntl_mvnr, i.monto_total, r.rntl_mvnr AS found,
           CASE WHEN r.rntl_rental_currency_code = 'USD'
                THEN CAST(round((r.rntl_revenue_rental + r.rntl_tax_rental) * d.valor, 0) AS DECIMAL(18,0)) END AS expected_local,
           CASE WHEN CAST(r.rntl_return_date AS DATE) <> DATE '1899-12-31' THEN CAST(r.rntl_return_date AS DATE) END AS ret,
           sib.s
    FROM invoices i
    LEFT JOIN rentals r ON r.rntl_mvnr = i.rntl_mvnr
    LEFT JOIN d ON d.day = CAST(r.rntl_handover_date AS DATE)
    LEFT JOIN sib ON sib.rntl_mvnr = i.rntl_mvnr
    WHERE i.finalizada = false
)
SELECT invoice_id, rntl_mvnr, expected_local, CAST(monto_total - expected_local AS DECIMAL(19,2)) AS difference,
       CASE WHEN found IS NULL THEN 'CONTRACT_NOT_LOADED' WHEN expected_local IS NULL THEN 'NO_DATA'
            WHEN abs(monto_total - expected_local) <= 500 THEN 'MATCH'
            WHEN abs(monto_total - expected_local) > 5000 THEN 'SEVERE' ELSE 'OVER_TOLERANCE' END AS status,
       coalesce(ret < DATE '2026-11-01', false) AS overdue, CAST(coalesce(s, 0) AS BIGINT) AS siblings
FROM j
