-- USD contracts' net and total at the handover day's official rate.
WITH d AS (
    SELECT CAST(unnest(generate_series(vigenciadesde, vigenciahasta, INTERVAL 1 DAY)) AS DATE) AS day, valor
    FROM fx_rates WHERE vigenciahasta >= vigenciadesde
), r AS (
    SELECT rntl_mvnr, CAST(rntl_handover_date AS DATE) AS handover_day, rntl_revenue_rental, rntl_tax_rental
    FROM rentals WHERE rntl_rental_currency_code = 'USD'
)
SELECT r.rntl_mvnr, r.handover_day, CAST(d.valor AS DECIMAL(14,4)) AS rate,
       CAST(round(r.rntl_revenue_rental * d.valor, 0) AS DECIMAL(18,0)) AS net_local,
       CAST(round((r.rntl_revenue_rental + r.rntl_tax_rental) * d.valor, 0) AS DECIMAL(18,0)) AS total_local
FROM r LEFT JOIN d ON d.day = r.handover_day
