-- Revision-key anomalies of the contract ledger.
SELECT (SELECT count(*) FROM rental_charges) AS lines,
       (SELECT count(*) FROM rental_charges WHERE chra_konr IS NULL) AS null_revision,
       (SELECT count(*) FROM rental_charges WHERE chra_inty IS NULL) AS null_side,
       (SELECT count(*) FROM rental_charges WHERE chra_pos IS NULL) AS null_position,
       (SELECT count(*) FROM rental_charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_charges)) AS repeated_rows,
       (SELECT count(*) FROM rental_charges c WHERE NOT EXISTS (SELECT 1 FROM rentals r WHERE r.rntl_mvnr = c.chra_mvnr)) AS orphan_lines,
       (SELECT count(DISTINCT chra_mvnr) FROM rental_charges) AS documents
