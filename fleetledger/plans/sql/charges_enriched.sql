-- Current lines of both ledgers with category and rounded amounts.
WITH cats(code, cat) AS (
    VALUES ('T','TARIFA'),('Y','CONTEXTO'),('BF','COBERTURA'),('LD','COBERTURA'),('SL','COBERTURA'),
           ('OW','CONTEXTO'),('OH','CONTEXTO'),('AE','CONTEXTO'),('DL','CONTEXTO'),('CO','CONTEXTO'),('CL','CONTEXTO'),
           ('AD','EXTRA'),('CS','EXTRA'),('BC','EXTRA'),('UP','EXTRA'),('PF','EXTRA'),('VA','EXTRA'),
           ('FI','AJUSTE'),('PP','AJUSTE'),('DC','PENALIZACION'),('RL','PENALIZACION'),
           ('OT','OTROS'),('D9','OTROS'),('X','OTROS'),('BS','OTROS'),('NV','OTROS'),('FC','OTROS'),
           ('RU','OTROS'),('DV','OTROS'),('RF','OTROS')
), cl AS (
    SELECT 'CONTRACT' AS ledger, c.chra_mvnr AS doc, c.chra_inty AS side, c.chra_pos AS pos, c.chra_konr AS revision,
           c.chra_chco AS code, c.chra_value_local AS vl, c.chra_value_rental AS vr, c.rntl_rental_currency_code AS cur
    FROM rental_charges c
    JOIN (SELECT chra_mvnr, max(chra_konr) AS m FROM rental_charges GROUP BY chra_mvnr) t
      ON c.chra_mvnr = t.chra_mvnr AND c.chra_konr = t.m
    WHERE c.chra_inty IS NOT NULL AND c.chra_pos IS NOT NULL
), rl AS (
    SELECT 'RESERVATION', c.chrs_resn, c.chrs_inty, c.chrs_pos, c.chrs_konr, c.chrs_chco, c.chrs_value_local,
           c.chrs_value_rental, c.rsrv_rental_currency_code
    FROM reservation_charges c
    JOIN (SELECT chrs_resn, max(chrs_konr) AS m FROM reservation_charges GROUP BY chrs_resn) t
      ON c.chrs_resn = t.chrs_resn AND c.chrs_konr = t.m
    WHERE c.chrs_inty IS NOT NULL AND c.chrs_pos IS NOT NULL
), u AS (SELECT * FROM cl UNION ALL SELECT * FROM rl)
SELECT ledger, doc, side, pos, revision, u.code, c.cat AS category,
       CAST(round(vl, 0) AS DECIMAL(18,0)) AS value_local,
       CAST(round(vr, 2) AS DECIMAL(18,2)) AS value_rental,
       CASE WHEN cur = 'USD' THEN CAST(round(vr, 2) AS DECIMAL(18,2)) END AS value_usd
FROM u LEFT JOIN cats c ON c.code = u.code
