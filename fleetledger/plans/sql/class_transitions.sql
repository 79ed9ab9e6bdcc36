-- Rentals and net per differing reserved-to-delivered pair.
WITH r AS /*include:_usd_rentals*/
SELECT reserved_class, vhgr_crs AS delivered_class, count(*) AS rentals,
       CAST(sum(rntl_revenue_rental) AS DECIMAL(28,2)) AS net_usd
FROM r WHERE reserved_class IS NOT NULL AND vhgr_crs IS NOT NULL AND reserved_class <> vhgr_crs GROUP BY 1, 2
