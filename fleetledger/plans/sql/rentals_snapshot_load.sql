-- Tenant 57 rentals with the two lineage columns.
SELECT rntl_mvnr, mndt_code, sys_upd_datm, TIMESTAMP '2026-11-01 00:00:00' AS _loaded_at, 'rentals' AS _source_table
FROM rentals WHERE mndt_code = 57
