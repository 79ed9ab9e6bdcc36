-- Rental header money in local, contract and USD figures.
SELECT rntl_mvnr,
       CAST(round(rntl_revenue_main_local, 0) AS DECIMAL(18,0)) AS base_local,
       CAST(round(rntl_revenue_local_currency, 0) AS DECIMAL(18,0)) AS total_local,
       CAST(round(coalesce(rntl_distount_local, 0), 0) AS DECIMAL(18,0)) AS discount_local,
       CAST(round(rntl_revenue_rental, 2) AS DECIMAL(18,2)) AS total_rental,
       CAST(round(rntl_tax_rental * rntl_exchange_rate_rental, 0) AS DECIMAL(18,0)) AS tax_local,
       CAST(round(rntl_exchange_rate_rental, 4) AS DECIMAL(13,4)) AS rate_rental,
       CASE WHEN rntl_rental_currency_code = 'USD' THEN CAST(round(rntl_revenue_main_rental, 2) AS DECIMAL(18,2)) END AS base_usd,
       CASE WHEN rntl_rental_currency_code = 'USD' THEN CAST(round(rntl_revenue_rental, 2) AS DECIMAL(18,2)) END AS total_usd,
       CASE WHEN rntl_rental_currency_code = 'USD' AND rntl_rental_days <> 0
            THEN CAST(round(rntl_revenue_main_rental / rntl_rental_days, 2) AS DECIMAL(18,2)) END AS daily_rate_usd,
       CASE WHEN rntl_rental_days <> 0
            THEN CAST(round(rntl_revenue_main_local / rntl_rental_days, 0) AS DECIMAL(18,0)) END AS daily_rate_local
FROM rentals
