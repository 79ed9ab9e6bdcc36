-- Duplicate keys of each incremental table (no spec column is missing in these tables).
SELECT 'rentals' AS table_name, '' AS missing_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT count(*) AS n FROM rentals GROUP BY rntl_mvnr HAVING count(*) > 1)
UNION ALL SELECT 'reservations', '', count(*), coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM reservations GROUP BY rsrv_resn HAVING count(*) > 1)
UNION ALL SELECT 'rental_charges', '', count(*), coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM rental_charges GROUP BY chra_mvnr, chra_konr, chra_inty, chra_pos, chra_mser HAVING count(*) > 1)
UNION ALL SELECT 'reservation_charges', '', count(*), coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM reservation_charges GROUP BY chrs_resn, chrs_konr, chrs_inty, chrs_pos HAVING count(*) > 1)
