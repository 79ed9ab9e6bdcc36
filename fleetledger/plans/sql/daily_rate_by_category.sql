-- Per class category of all rentals: rentals, days, base, extras and base per day.
WITH a AS (
    SELECT coalesce(g.vhgr_category_level2, 'SIN CATEGORIA') AS category, count(*) AS rentals,
           sum(r.rntl_rental_days) AS days, round(sum(r.rntl_revenue_main_local), 0) AS b,
           round(sum(r.rntl_revenue_secondary_local), 0) AS x
    FROM rentals r LEFT JOIN vehicle_groups g ON g.vhgr_crs = r.vhgr_crs GROUP BY 1
)
SELECT category, rentals, CAST(days AS BIGINT) AS days, CAST(b AS DECIMAL(28,0)) AS base_local,
       CAST(x AS DECIMAL(28,0)) AS extras_local, CAST(b + x AS DECIMAL(28,0)) AS total_local,
       CAST(round(b / days, 0) AS DECIMAL(28,0)) AS base_per_day_local
FROM a WHERE days > 0
