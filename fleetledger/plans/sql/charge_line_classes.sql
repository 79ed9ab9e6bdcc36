-- Classification of every line of the unified ledger: contract lines and converted reservations' lines.
WITH sp AS /*include:prepaid_split*/, rl AS (
    SELECT c.* FROM reservation_charges c
    JOIN (SELECT chrs_resn, max(chrs_konr) AS m FROM reservation_charges GROUP BY chrs_resn) t
      ON c.chrs_resn = t.chrs_resn AND c.chrs_konr = t.m
    WHERE c.chrs_inty IS NOT NULL AND c.chrs_pos IS NOT NULL
), u AS (
    SELECT 'CONTRACT' AS source, chra_mvnr AS rntl_mvnr, rsrv_resn, chra_inty AS side, chra_pos AS pos, chra_mser AS mser,
           chra_chco AS code, prepaid_rental AS p, counter_rental AS c, in_reservation AS inr FROM sp
    UNION ALL
    SELECT 'RESERVATION', r.rntl_mvnr, rl.chrs_resn, rl.chrs_inty, rl.chrs_pos, NULL, rl.chrs_chco, rl.chrs_value_rental, 0, true
    FROM rl JOIN rentals r ON r.rsrv_resn = rl.chrs_resn AND r.rsrv_resn > 0
)
SELECT u.source, u.rntl_mvnr, u.rsrv_resn, u.side, u.pos, u.mser, u.code,
       CASE WHEN coalesce(x.rsrv_resn, 0) > 0 THEN coalesce(u.inr, false) END AS in_reservation,
       CASE WHEN u.source = 'RESERVATION' THEN 'RESERVATION' WHEN u.inr THEN 'COUNTER_WITH_RESERVATION'
            ELSE 'ADDED_AT_COUNTER' END AS origin,
       CASE WHEN u.side = 'M' THEN x.rntl_payment_type ELSE x.rntl_payment_type_s END AS payment_method,
       CASE WHEN u.side = 'M' THEN x.rntl_payment_type_code ELSE x.rntl_payment_type_s_code END AS payment_method_code,
       CASE WHEN u.source = 'RESERVATION' THEN 'RESERVATION'
            WHEN u.side = 'M' AND x.rntl_agency1_type = 'Wholesaler' THEN 'THIRD_PARTY'
            WHEN u.side = 'S' AND x.rntl_payment_type_s_code = 'FE' THEN 'COUNTER'
            WHEN u.side = 'M' THEN 'MAIN' ELSE 'COUNTER' END AS payer_bucket,
       CASE WHEN u.p > 0 AND u.c > 0 THEN 'MIXED' WHEN u.p > 0 THEN 'PREPAID' WHEN u.c > 0 THEN 'COUNTER' ELSE 'NONE' END AS split_label
FROM u LEFT JOIN rentals x ON x.rntl_mvnr = u.rntl_mvnr
