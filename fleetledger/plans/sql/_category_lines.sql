-- Shared part: Current USD contract lines of billable contracts.
WITH e AS /*include:charges_enriched*/
SELECT e.* FROM e
JOIN rentals r ON r.rntl_mvnr = e.doc
LEFT JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
WHERE e.ledger = 'CONTRACT' AND e.value_usd IS NOT NULL AND trim(coalesce(v.vhcl_plate, '')) <> ''
  AND coalesce(r.rntl_revenue_rental, 0) + coalesce(r.rntl_tax_rental, 0) > 0
