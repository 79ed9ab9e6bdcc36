-- Full reload log of both charge ledgers for tenant 57.
SELECT 'rental_charges' AS table_name, 'FULL' AS mode, count(*) AS rows_loaded,
       strftime(max(sys_upd_datm), '%Y-%m-%d %H:%M:%S') AS watermark_to,
       CASE WHEN count(*) > 0 THEN 'SUCCESS' ELSE 'EMPTY' END AS status
FROM rental_charges WHERE mndt_code = 57
UNION ALL
SELECT 'reservation_charges', 'FULL', count(*), strftime(max(sys_upd_datm), '%Y-%m-%d %H:%M:%S'),
       CASE WHEN count(*) > 0 THEN 'SUCCESS' ELSE 'EMPTY' END
FROM reservation_charges WHERE mndt_code = 57
