-- Per delivered class of billable USD rentals.
WITH r AS /*include:_usd_rentals*/, a AS (
    SELECT vhgr_crs, count(*) AS rentals, CAST(sum(rntl_revenue_rental) AS DECIMAL(28,2)) AS net_usd,
           avg(rntl_rental_days) AS d,
           count_if(reserved_class IS NOT NULL AND vhgr_crs IS NOT NULL AND reserved_class <> vhgr_crs) AS class_changes,
           count_if(rsrv_resn = 0) AS walk_ins
    FROM r GROUP BY 1
)
SELECT vhgr_crs, rentals, net_usd, CAST(round(net_usd / rentals, 2) AS DECIMAL(28,2)) AS avg_ticket_usd,
       round(d, 2) AS avg_days, class_changes, walk_ins,
       round(100.0 * class_changes / rentals, 2) AS change_rate_pct, round(100.0 * walk_ins / rentals, 2) AS walk_in_rate_pct
FROM a
