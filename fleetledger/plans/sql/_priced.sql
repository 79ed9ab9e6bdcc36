-- Shared part: counter-ledger USD lines of rentals with a plate, priced per line at the handover day's rate.
WITH sp AS /*include:prepaid_split*/, d AS (
    SELECT CAST(unnest(generate_series(vigenciadesde, vigenciahasta, INTERVAL 1 DAY)) AS DATE) AS day, valor
    FROM fx_rates WHERE vigenciahasta >= vigenciadesde
), r AS (
    SELECT r.rntl_mvnr, r.oprt_bed, r.brnc_code_handover, d.valor AS rate
    FROM rentals r
    JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
    LEFT JOIN d ON d.day = CAST(r.rntl_handover_date AS DATE)
    WHERE r.rntl_rental_currency_code = 'USD' AND trim(coalesce(v.vhcl_plate, '')) <> ''
), l AS (
    SELECT sp.chra_mvnr, sp.chra_pos, sp.chra_chco,
           CASE WHEN sp.chra_chco = 'T' THEN 'SALES' WHEN sp.chra_chco IN ('BF', 'LD', 'SL') THEN 'COVER'
                WHEN sp.chra_chco = 'Y' THEN 'LOCATION' ELSE 'EXTRAS' END AS bucket,
           CAST(sp.chra_value_rental AS DECIMAL(18,2)) AS line_usd,
           CAST(CASE WHEN abs(sp.counter_rental) < 0.01 THEN sp.chra_value_rental ELSE sp.prepaid_rental END AS DECIMAL(18,2)) AS prepaid_usd,
           CAST(CASE WHEN abs(sp.counter_rental) < 0.01 THEN 0 ELSE sp.counter_rental END AS DECIMAL(18,2)) AS counter_usd,
           r.rate, r.oprt_bed, r.brnc_code_handover
    FROM sp JOIN r ON r.rntl_mvnr = sp.chra_mvnr
    WHERE sp.chra_value_rental > 0
)
SELECT chra_mvnr, chra_pos, chra_chco, bucket, line_usd, prepaid_usd, counter_usd,
       CAST(round(line_usd * rate, 0) AS DECIMAL(18,0)) AS line_local,
       CAST(round(prepaid_usd * rate, 0) AS DECIMAL(18,0)) AS prepaid_local,
       CAST(round(counter_usd * rate, 0) AS DECIMAL(18,0)) AS counter_local,
       oprt_bed, brnc_code_handover
FROM l
