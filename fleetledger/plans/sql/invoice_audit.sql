-- Every invoice with its implied rate against the official rate.
WITH d AS (
    SELECT CAST(unnest(generate_series(vigenciadesde, vigenciahasta, INTERVAL 1 DAY)) AS DATE) AS day, valor
    FROM fx_rates WHERE vigenciahasta >= vigenciadesde
), j AS (
    SELECT i.invoice_id, i.monto_total, i.finalizada, i.revisada,
           CASE WHEN r.rntl_mvnr IS NOT NULL THEN CAST(r.rntl_handover_date AS DATE) ELSE i.fecha_emision END AS period_day,
           CAST(CASE WHEN r.rntl_rental_currency_code = 'USD' THEN r.rntl_revenue_rental + r.rntl_tax_rental END AS DECIMAL(18,2)) AS usd_total,
           CAST(d.valor AS DECIMAL(14,4)) AS official_rate
    FROM invoices i LEFT JOIN rentals r ON r.rntl_mvnr = i.rntl_mvnr
    LEFT JOIN d ON d.day = CAST(r.rntl_handover_date AS DATE)
), k AS (
    SELECT *, CAST(CASE WHEN usd_total <> 0 THEN round(monto_total / usd_total, 4) END AS DECIMAL(18,4)) AS implied_rate FROM j
)
SELECT invoice_id, period_day, usd_total, implied_rate, official_rate,
       CAST(implied_rate - official_rate AS DECIMAL(18,4)) AS rate_gap,
       CASE WHEN revisada THEN 'REVIEWED' WHEN finalizada THEN 'FINAL' ELSE 'OPEN' END AS state
FROM k
