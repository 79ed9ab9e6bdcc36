-- Income and cost of each vehicle up to 2026-11-01, and its result per day in fleet.
WITH v AS (
    SELECT vhcl_int_num, coalesce(greatest(date_diff('day', CAST(vhcl_first_ci_date AS DATE), least(coalesce(CAST(vhcl_grounded_date AS DATE), DATE '2026-11-01'), DATE '2026-11-01')) + 1, 0), 0) AS days
    FROM vehicles WHERE vhcl_int_num <> 99999999
), r AS (
    SELECT vhcl_int_num, sum(rntl_rental_days) AS d, sum(rntl_revenue_local_currency) AS m FROM rentals GROUP BY ALL
), c AS (
    SELECT vhcl_int_num, sum(inci_estimated_cost) FILTER (kind = 'INCIDENTS') AS i, sum(tras_cost) FILTER (kind = 'TRANSFERS') AS t FROM captures GROUP BY ALL
), s AS (
    SELECT vhcl_int_num, count(*) AS w FROM /*include:manual_state_apply*/ WHERE estado IN ('MANTENIMIENTO', 'TALLER') GROUP BY ALL
), a AS (
    SELECT v.vhcl_int_num, v.days, coalesce(r.d, 0) AS d, CAST(coalesce(r.m, 0) AS DECIMAL(18,2)) AS m, CAST(coalesce(c.i, 0) AS DECIMAL(18,2)) AS i,
           CAST(coalesce(c.t, 0) AS DECIMAL(18,2)) AS t, coalesce(s.w, 0) AS w
    FROM v LEFT JOIN r USING (vhcl_int_num) LEFT JOIN c USING (vhcl_int_num) LEFT JOIN s USING (vhcl_int_num)
)
SELECT vhcl_int_num, CAST(days AS BIGINT) AS fleet_days, CAST(d AS BIGINT) AS rented_days, m AS revenue_local, i AS incident_cost, t AS transfer_cost, w AS workshop_days,
       CAST(m - i - t AS DECIMAL(18,2)) AS result_local, CASE WHEN days > 0 THEN CAST(round((m - i - t) / days, 2) AS DECIMAL(18,2)) END AS result_per_day
FROM a
