-- Rentals with a non-blank plate and a positive total with tax.
WITH r AS (
    SELECT r.rntl_mvnr, v.vhcl_plate AS plate,
           coalesce(r.rntl_revenue_rental, 0) + coalesce(r.rntl_tax_rental, 0) AS t
    FROM rentals r LEFT JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
)
SELECT rntl_mvnr, plate, CAST(t AS DECIMAL(18,2)) AS total_with_tax_rental
FROM r WHERE trim(coalesce(plate, '')) <> '' AND t > 0
