-- Official-rate net against the source system's local net.
WITH d AS (
    SELECT CAST(unnest(generate_series(vigenciadesde, vigenciahasta, INTERVAL 1 DAY)) AS DATE) AS day, valor
    FROM fx_rates WHERE vigenciahasta >= vigenciadesde
), x AS (
    SELECT r.rntl_mvnr,
           CAST(round(r.rntl_revenue_rental * d.valor, 0) AS DECIMAL(18,0)) AS official_local,
           CAST(round(r.rntl_revenue_local_currency, 0) AS DECIMAL(18,0)) AS source_local
    FROM rentals r LEFT JOIN d ON d.day = CAST(r.rntl_handover_date AS DATE)
    WHERE r.rntl_rental_currency_code = 'USD'
)
SELECT rntl_mvnr, official_local, source_local, CAST(official_local - source_local AS DECIMAL(19,0)) AS gap_local FROM x
