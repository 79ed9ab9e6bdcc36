-- The duplicate-invoice report as flat text.
WITH c AS (
    SELECT rntl_mvnr, list_sort(list(invoice_id)) AS ids FROM invoices WHERE rntl_mvnr IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1
)
SELECT i.invoice_id, i.rntl_mvnr, i.sede_codigo, CAST(i.monto_total AS VARCHAR) AS monto_total,
       strftime(i.capturado_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS capturado_at,
       array_to_string(list_filter(c.ids, lambda x: x <> i.invoice_id), ', ') AS siblings
FROM invoices i JOIN c ON c.rntl_mvnr = i.rntl_mvnr
