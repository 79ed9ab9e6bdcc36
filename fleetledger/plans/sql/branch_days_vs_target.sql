-- October 2026 plate-days and 24-hour blocks per handover branch against a target of 500 days each.
WITH r AS (
    SELECT r.rntl_mvnr, r.brnc_code_handover AS b, v.vhcl_plate AS plate, r.rntl_handover_datm AS hts, r.rntl_return_datm AS rts,
           CAST(r.rntl_handover_date AS DATE) AS s,
           least(coalesce(CASE WHEN CAST(r.rntl_return_date AS DATE) <> DATE '1899-12-31' THEN CAST(r.rntl_return_date AS DATE) END,
                          DATE '2026-11-01'), DATE '2026-11-01') AS e
    FROM rentals r JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
    WHERE r.rntl_rental_currency_code = 'USD' AND trim(coalesce(v.vhcl_plate, '')) <> '' AND r.rntl_handover_datm IS NOT NULL
), k AS (
    SELECT * FROM r WHERE s <= DATE '2026-11-01' AND s <= DATE '2026-10-31' AND e >= DATE '2026-10-01'
), pd AS (
    SELECT b, count(DISTINCT (plate, day)) AS plate_days FROM (
        SELECT b, plate, unnest(generate_series(greatest(s, DATE '2026-10-01'), least(e, DATE '2026-10-31'), INTERVAL 1 DAY)) AS day FROM k
    ) GROUP BY b
), bl AS (
    SELECT b, count(*) AS contracts,
           sum(greatest(ceil((epoch(least(coalesce(rts, TIMESTAMP '2026-11-01 00:00:00'), TIMESTAMP '2026-11-01 00:00:00',
                                           TIMESTAMP '2026-11-01 00:00:00'))
                              - epoch(greatest(hts, TIMESTAMP '2026-10-01 00:00:00'))) / 86400.0), 1)) AS blocks
    FROM k GROUP BY b
), u AS (
    SELECT b, plate_days, 0 AS blocks, 0 AS contracts FROM pd UNION ALL SELECT b, 0, blocks, contracts FROM bl
), m AS (
    SELECT b, CAST(sum(plate_days) AS BIGINT) AS plate_days, CAST(sum(blocks) AS BIGINT) AS blocks_24h,
           CAST(sum(contracts) AS BIGINT) AS contracts, CAST(500 AS BIGINT) AS target_days
    FROM u GROUP BY b
), t AS (
    SELECT b AS brnc_code, contracts, plate_days, blocks_24h, target_days FROM m
    UNION ALL
    SELECT NULL, sum(contracts), sum(plate_days), sum(blocks_24h), sum(target_days) FROM m
)
SELECT CAST(brnc_code AS INTEGER) AS brnc_code, CAST(contracts AS BIGINT) AS contracts, CAST(plate_days AS BIGINT) AS plate_days,
       CAST(blocks_24h AS BIGINT) AS blocks_24h, CAST(target_days AS BIGINT) AS target_days,
       coalesce(CASE WHEN target_days <> 0 THEN round(100.0 * blocks_24h / target_days, 1) END, 0.0) AS target_pct
FROM t
