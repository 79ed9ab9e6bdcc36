-- Counter, prepaid and total per bucket, then gross, discount and net.
WITH p AS /*include:_priced*/, b(ord, bucket) AS (VALUES (1, 'SALES'), (2, 'COVER'), (3, 'LOCATION'), (4, 'EXTRAS')),
rows AS (
    SELECT b.ord, b.bucket, CAST(coalesce(sum(p.counter_usd), 0) AS DECIMAL(28,2)) AS c,
           CAST(coalesce(sum(p.prepaid_usd), 0) AS DECIMAL(28,2)) AS pp, CAST(coalesce(sum(p.line_usd), 0) AS DECIMAL(28,2)) AS t
    FROM b LEFT JOIN p ON p.bucket = b.bucket GROUP BY b.ord, b.bucket
), disc AS (
    SELECT -coalesce(sum(rntl_discount_secondary_rental), 0) AS c, -coalesce(sum(rntl_discount_main_rental), 0) AS pp
    FROM rentals WHERE rntl_mvnr IN (SELECT chra_mvnr FROM p)
), g AS (SELECT sum(c) AS c, sum(pp) AS pp, sum(t) AS t FROM rows)
SELECT CAST(ord AS INTEGER) AS "order", bucket, c AS counter_usd, pp AS prepaid_usd, t AS total_usd FROM rows
UNION ALL SELECT 5, 'GROSS', CAST(c AS DECIMAL(28,2)), CAST(pp AS DECIMAL(28,2)), CAST(t AS DECIMAL(28,2)) FROM g
UNION ALL SELECT 6, 'DISCOUNT', CAST(c AS DECIMAL(28,2)), CAST(pp AS DECIMAL(28,2)), CAST(c + pp AS DECIMAL(28,2)) FROM disc
UNION ALL SELECT 7, 'NET', CAST(g.c + d.c AS DECIMAL(28,2)), CAST(g.pp + d.pp AS DECIMAL(28,2)), CAST(g.t + d.c + d.pp AS DECIMAL(28,2))
FROM g, disc d
