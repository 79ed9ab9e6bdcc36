-- Invoices of contracts invoiced more than once with their sibling ids.
WITH c AS (
    SELECT rntl_mvnr, count(*) AS n, list_sort(list(invoice_id)) AS ids FROM invoices
    WHERE rntl_mvnr IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT i.invoice_id, i.rntl_mvnr, c.n AS invoices_for_contract, list_filter(c.ids, lambda x: x <> i.invoice_id) AS siblings
FROM invoices i JOIN c ON c.rntl_mvnr = i.rntl_mvnr
