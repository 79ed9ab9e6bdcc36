-- Contract charge lines at each document's highest non-null revision.
SELECT c.*
FROM rental_charges c
JOIN (SELECT chra_mvnr, max(chra_konr) AS top_rev FROM rental_charges GROUP BY chra_mvnr) t
  ON c.chra_mvnr = t.chra_mvnr AND c.chra_konr = t.top_rev
WHERE c.chra_inty IS NOT NULL AND c.chra_pos IS NOT NULL
