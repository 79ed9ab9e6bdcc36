-- The 20 most rented models of billable USD rentals.
WITH r AS /*include:_usd_rentals*/, a AS (
    SELECT model, count(*) AS rentals, CAST(sum(rntl_revenue_rental) AS DECIMAL(28,2)) AS net_usd,
           CAST(sum(rntl_rental_days) AS BIGINT) AS days, count(DISTINCT plate) AS plates
    FROM r WHERE model <> '' GROUP BY 1 ORDER BY rentals DESC, model LIMIT 20
)
SELECT model, CAST(row_number() OVER (ORDER BY rentals DESC, model) AS INTEGER) AS rank, rentals, net_usd,
       CAST(round(net_usd / rentals, 2) AS DECIMAL(28,2)) AS avg_ticket_usd, days, plates
FROM a
