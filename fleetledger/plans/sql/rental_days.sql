-- One row per rental and covered day; open or unknown returns run to 2026-11-01.
WITH s AS (
    SELECT rntl_mvnr, CAST(rntl_handover_date AS DATE) AS s,
           coalesce(CASE WHEN CAST(rntl_return_date AS DATE) <> DATE '1899-12-31' THEN CAST(rntl_return_date AS DATE) END,
                    DATE '2026-11-01') AS e
    FROM rentals
)
SELECT rntl_mvnr, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM s WHERE s <= e
