-- Secondary-side codes, categories and local total of each contract's current revision.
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
    WHERE c.chra_inty = 'S' AND c.chra_pos IS NOT NULL
)
SELECT cl.chra_mvnr AS rntl_mvnr,
       coalesce(string_agg(cl.chra_chco, ', ' ORDER BY cl.chra_pos, cl.chra_mser, cl.chra_chco), '') AS codes,
       array_to_string(list_sort(list_distinct(list(coalesce(t.cat, 'OTROS')))), ',') AS categories,
       coalesce(string_agg(CASE WHEN cl.chra_chco IS NOT NULL THEN coalesce(t.descr, cl.chra_chco) END, '; '
                ORDER BY cl.chra_pos, cl.chra_mser, cl.chra_chco), '') AS descriptions,
       CAST(round(sum(cl.chra_value_local), 0) AS DECIMAL(18,0)) AS total_local
FROM cl LEFT JOIN types t ON t.code = cl.chra_chco
GROUP BY cl.chra_mvnr
