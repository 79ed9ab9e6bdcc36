-- Shared part: Billable USD rentals with plate, model and reserved class.
SELECT r.*, v.vhcl_plate AS plate,
       CASE WHEN v.vhcl_int_num IS NOT NULL THEN trim(coalesce(v.vhmd_brand_name, '') || ' ' || coalesce(v.vhmd_generic_model, '')) END AS model,
       s.vhgr_crs AS reserved_class
FROM rentals r
LEFT JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
LEFT JOIN reservations s ON s.rsrv_resn = r.rsrv_resn AND r.rsrv_resn > 0
WHERE r.rntl_rental_currency_code = 'USD' AND trim(coalesce(v.vhcl_plate, '')) <> ''
  AND coalesce(r.rntl_revenue_rental, 0) + coalesce(r.rntl_tax_rental, 0) > 0
