-- One state per vehicle and day: state fields from the latest entry, plate, branch and id from the earliest.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY vhcl_int_num, fecha ORDER BY created_at DESC NULLS LAST, id DESC) AS last_rk,
              row_number() OVER (PARTITION BY vhcl_int_num, fecha ORDER BY created_at ASC NULLS FIRST, id) AS first_rk
    FROM manual_states
)
SELECT f.id, f.vhcl_int_num, f.fecha, f.placa, l.estado, l.nota, l.asesor_codigo, f.sede_codigo, l.created_by,
       l.created_at AT TIME ZONE 'UTC' AS created_at
FROM r f JOIN r l ON l.vhcl_int_num = f.vhcl_int_num AND l.fecha = f.fecha AND l.last_rk = 1
WHERE f.first_rk = 1
