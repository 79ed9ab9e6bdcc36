-- What each revision of a contract's charge lines changed against the one before it.
WITH g AS (
    SELECT chra_mvnr, chra_konr, count(*) AS lines, sum(coalesce(chra_value_local, 0)) AS total, coalesce(list(DISTINCT chra_chco) FILTER (chra_chco IS NOT NULL), []) AS codes
    FROM rental_charges WHERE chra_konr IS NOT NULL AND chra_inty IS NOT NULL AND chra_pos IS NOT NULL GROUP BY ALL
), p AS (
    SELECT *, lag(total) OVER w AS total_before, lag(codes) OVER w AS codes_before, max(chra_konr) OVER (PARTITION BY chra_mvnr) AS last
    FROM g WINDOW w AS (PARTITION BY chra_mvnr ORDER BY chra_konr)
), n AS (
    SELECT chra_mvnr, chra_konr, string_agg(c, ', ' ORDER BY c) FILTER (NOT list_contains(codes_before, c)) AS added
    FROM (SELECT chra_mvnr, chra_konr, codes_before, unnest(codes) AS c FROM p WHERE codes_before IS NOT NULL) GROUP BY ALL
), r AS (
    SELECT chra_mvnr, chra_konr, string_agg(c, ', ' ORDER BY c) FILTER (NOT list_contains(codes, c)) AS removed
    FROM (SELECT chra_mvnr, chra_konr, codes, unnest(codes_before) AS c FROM p WHERE codes_before IS NOT NULL) GROUP BY ALL
)
SELECT p.chra_mvnr, p.chra_konr, p.lines, CAST(p.total AS DECIMAL(28,5)) AS total_local, CAST(p.total - p.total_before AS DECIMAL(28,5)) AS change_local,
       CASE WHEN p.codes_before IS NOT NULL THEN coalesce(n.added, '') END AS added_codes,
       CASE WHEN p.codes_before IS NOT NULL THEN coalesce(r.removed, '') END AS removed_codes, p.chra_konr = p.last AS is_latest
FROM p LEFT JOIN n USING (chra_mvnr, chra_konr) LEFT JOIN r USING (chra_mvnr, chra_konr)
