-- Statement rows of each USD contract: current lines by side and position, then the totals.
WITH types(code, descr, cat) AS (
    VALUES ('T','Time and mileage (tarifa por tiempo + kilometros)','TARIFA'),
           ('Y','Location fee (recargo por ubicacion, ej. aeropuerto)','CONTEXTO'),
           ('BF','Full coverage (cobertura completa del vehiculo)','COBERTURA'),
           ('LD','Loss Damage Waiver (cobertura por danos)','COBERTURA'),
           ('SL','Supplemental Liability (responsabilidad civil extra)','COBERTURA'),
           ('OW','One-way fee (entrega en sede distinta)','CONTEXTO'),
           ('OH','Out of hours (apertura fuera de horario)','CONTEXTO'),
           ('AE','Recargo menor de 25 anios (young driver fee)','CONTEXTO'),
           ('DL','Delivery (entrega a domicilio)','CONTEXTO'),
           ('CO','Collection (cobranza/pickup post-rental)','CONTEXTO'),
           ('CL','Collection (recogida del vehiculo)','CONTEXTO'),
           ('AD','Conductor adicional','EXTRA'), ('CS','Silla para nino (child seat)','EXTRA'),
           ('BC','Asistencia en carretera (road assistance)','EXTRA'), ('UP','Upgrade de categoria','EXTRA'),
           ('PF','Prepaid fuel (combustible prepagado)','EXTRA'), ('VA','Lavada del vehiculo','EXTRA'),
           ('FI','Fee administrativo','AJUSTE'), ('PP','Prepaid difference','AJUSTE'),
           ('DC','Damage Charge (cobro por dano tras devolucion)','PENALIZACION'), ('RL','Late return','PENALIZACION'),
           ('OT','Otros cargos varios','OTROS'), ('D9','(sin info)','OTROS'), ('X','(ajuste especial)','OTROS'),
           ('BS','(sin info)','OTROS'), ('NV','(sin info)','OTROS'), ('FC','(sin info)','OTROS'),
           ('RU','(sin info)','OTROS'), ('DV','(sin info)','OTROS'), ('RF','(sin info)','OTROS')
), cl AS (
    SELECT c.* FROM rental_charges c
    JOIN (SELECT chra_mvnr, max(chra_konr) AS m FROM rental_charges GROUP BY chra_mvnr) t
      ON c.chra_mvnr = t.chra_mvnr AND c.chra_konr = t.m
    WHERE c.chra_inty IS NOT NULL AND c.chra_pos IS NOT NULL
), rl AS (
    SELECT c.* FROM reservation_charges c
    JOIN (SELECT chrs_resn, max(chrs_konr) AS m FROM reservation_charges GROUP BY chrs_resn) t
      ON c.chrs_resn = t.chrs_resn AND c.chrs_konr = t.m
    WHERE c.chrs_inty IS NOT NULL AND c.chrs_pos IS NOT NULL
), amt AS (
    SELECT chrs_resn, chrs_inty, chrs_chco, sum(chrs_value_rental) AS pr
    FROM rl WHERE chrs_chco IS NOT NULL GROUP BY ALL
), l AS (
    SELECT cl.chra_mvnr AS rntl_mvnr, cl.chra_inty AS side, cl.chra_pos AS pos, cl.chra_mser AS mser, cl.chra_chco AS code,
           t.descr AS description, cl.rntl_rental_currency_code AS cur, cl.chra_value_rental AS v, coalesce(a.pr, 0) AS p
    FROM cl
    LEFT JOIN rentals r ON r.rntl_mvnr = cl.chra_mvnr
    LEFT JOIN amt a ON a.chrs_resn = r.rsrv_resn AND r.rsrv_resn > 0 AND a.chrs_inty = cl.chra_inty AND a.chrs_chco = cl.chra_chco
    LEFT JOIN types t ON t.code = cl.chra_chco
), lu AS (
    SELECT rntl_mvnr, side, pos, mser, code, description,
           CAST(round(v, 2) AS DECIMAL(28,2)) AS amount_usd, CAST(round(p, 2) AS DECIMAL(28,2)) AS prepaid_usd,
           CAST(round(v - p, 2) AS DECIMAL(28,2)) AS counter_usd
    FROM l WHERE cur = 'USD' AND v IS NOT NULL
), body AS (
    SELECT rntl_mvnr, 1 AS section, row_number() OVER (PARTITION BY rntl_mvnr ORDER BY side, pos, mser NULLS FIRST, code NULLS FIRST, amount_usd, prepaid_usd NULLS FIRST) AS seq,
           'LINE' AS kind, side, pos, code, description, amount_usd, prepaid_usd, counter_usd
    FROM lu
), g AS (
    SELECT rntl_mvnr, sum(amount_usd) AS g, sum(prepaid_usd) AS gp, sum(counter_usd) AS gc FROM lu GROUP BY 1
), s AS /*include:contract_summary*/, f AS (
    SELECT g.*, s.discount_usd AS disc, s.tax_usd AS tax, coalesce(r.rntl_discount_main_rental, 0) AS dm,
           coalesce(r.rntl_discount_secondary_rental, 0) AS ds
    FROM g JOIN s ON s.rntl_mvnr = g.rntl_mvnr AND s.discount_usd IS NOT NULL
    LEFT JOIN rentals r ON r.rntl_mvnr = g.rntl_mvnr
), foot AS (
    SELECT rntl_mvnr, 1 AS seq, 'GROSS' AS kind, g AS a, gp AS p, gc AS c FROM f
    UNION ALL SELECT rntl_mvnr, 2, 'DISCOUNT', -disc, -dm, -ds FROM f
    UNION ALL SELECT rntl_mvnr, 3, 'NET', g - disc, gp - dm, gc - ds FROM f
    UNION ALL SELECT rntl_mvnr, 4, 'TAX', tax, NULL, NULL FROM f
    UNION ALL SELECT rntl_mvnr, 5, 'TOTAL', g - disc + tax, NULL, NULL FROM f
)
SELECT rntl_mvnr, CAST(section AS INTEGER) AS section, CAST(seq AS INTEGER) AS seq, kind, side, pos, code, description,
       amount_usd, prepaid_usd, counter_usd FROM body
UNION ALL
SELECT rntl_mvnr, 2, CAST(seq AS INTEGER), kind, NULL, NULL, NULL, NULL, CAST(a AS DECIMAL(28,2)), CAST(p AS DECIMAL(28,2)),
       CAST(c AS DECIMAL(28,2)) FROM foot
