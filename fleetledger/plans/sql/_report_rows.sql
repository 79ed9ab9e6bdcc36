-- Shared part: Contract summaries of billable USD rentals (plate not blank, positive total with tax).
WITH s AS /*include:contract_summary*/
SELECT s.*, r.rntl_rental_days, r.brnc_code_handover, r.vhgr_crs, r.oprt_bed, r.rntl_handover_datm,
       r.rntl_discount_main_rental, r.rntl_discount_secondary_rental
FROM s JOIN rentals r ON r.rntl_mvnr = s.rntl_mvnr
LEFT JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
WHERE r.rntl_rental_currency_code = 'USD' AND trim(coalesce(v.vhcl_plate, '')) <> ''
  AND coalesce(r.rntl_revenue_rental, 0) + coalesce(r.rntl_tax_rental, 0) > 0
