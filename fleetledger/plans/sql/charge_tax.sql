-- Current contract lines with tax at the rental's percentage, 19 by default.
WITH cl AS (
    SELECT c.* FROM rental_charges c
    JOIN (SELECT chra_mvnr, max(chra_konr) AS m FROM rental_charges GROUP BY chra_mvnr) t
      ON c.chra_mvnr = t.chra_mvnr AND c.chra_konr = t.m
    WHERE c.chra_inty IS NOT NULL AND c.chra_pos IS NOT NULL
), p AS (
    SELECT cl.*, CAST(coalesce(r.rntl_tax_percentage_m, 19) AS DECIMAL(5,2)) AS pct
    FROM cl LEFT JOIN rentals r ON r.rntl_mvnr = cl.chra_mvnr
)
SELECT chra_mvnr, chra_inty, chra_pos, chra_mser, pct AS tax_pct,
       CAST(round(chra_value_local * (1 + pct * 0.01), 0) AS DECIMAL(18,0)) AS value_with_tax_local,
       CAST(round(chra_value_rental * (1 + pct * 0.01), 2) AS DECIMAL(18,2)) AS value_with_tax_rental,
       CASE WHEN rntl_rental_currency_code = 'USD'
            THEN CAST(round(chra_value_rental * (1 + pct * 0.01), 2) AS DECIMAL(18,2)) END AS value_with_tax_usd
FROM p
