-- Tenant rentals changed in the year before 2026-11-01 with the new mark.
WITH b AS (
    SELECT rntl_mvnr, sys_upd_datm FROM rentals
    WHERE mndt_code = 57 AND sys_upd_datm > TIMESTAMP '2025-11-01 00:00:00'
)
SELECT rntl_mvnr, sys_upd_datm, (SELECT max(sys_upd_datm) FROM b) AS new_mark FROM b
