-- Billable USD contracts newest first with prepaid and counter parts.
WITH r AS /*include:_report_rows*/, sp AS /*include:prepaid_split*/, p AS (
    SELECT chra_mvnr, sum(prepaid_rental) AS p, sum(counter_rental) AS c FROM sp GROUP BY 1
), x AS (
    SELECT r.rntl_mvnr, r.rntl_handover_datm AS handover, r.total_usd,
           CAST(round(p.p - coalesce(r.rntl_discount_main_rental, 0), 2) AS DECIMAL(18,2)) AS prepaid_usd,
           CAST(round(p.c - coalesce(r.rntl_discount_secondary_rental, 0), 2) AS DECIMAL(18,2)) AS counter_usd
    FROM r LEFT JOIN p ON p.chra_mvnr = r.rntl_mvnr
)
SELECT rntl_mvnr, CAST(row_number() OVER (ORDER BY handover DESC NULLS LAST, rntl_mvnr DESC) AS INTEGER) AS position,
       handover, total_usd, prepaid_usd, counter_usd,
       CAST(round(prepaid_usd * 1.19, 2) AS DECIMAL(18,2)) AS prepaid_with_tax_usd,
       CAST(round(counter_usd * 1.19, 2) AS DECIMAL(18,2)) AS counter_with_tax_usd
FROM x
