-- Latest publication on or before each rental handover day.
WITH days AS (SELECT DISTINCT CAST(rntl_handover_date AS DATE) AS day FROM rentals WHERE rntl_handover_date IS NOT NULL)
SELECT d.day, p.vigenciadesde AS rate_date, p.valor AS rate
FROM days d
LEFT JOIN LATERAL (
    SELECT vigenciadesde, valor FROM fx_rates f WHERE f.vigenciadesde <= d.day
    ORDER BY vigenciadesde DESC LIMIT 1
) p ON true
