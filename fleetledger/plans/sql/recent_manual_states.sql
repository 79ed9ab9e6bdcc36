-- The 20 newest captured manual states with branch names.
WITH t AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM manual_states
)
SELECT t.id, CAST(t.position AS INTEGER) AS position, t.vhcl_int_num, t.placa, t.fecha, t.estado, b.brnc_name AS branch_name,
       t.created_at AT TIME ZONE 'UTC' AS created_at
FROM t LEFT JOIN branches b ON b.brnc_code = t.sede_codigo WHERE t.position <= 20
