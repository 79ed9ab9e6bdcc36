-- Values offered by the report filters and the date and year bounds.
SELECT DISTINCT 'BRANCH' AS kind, CAST(brnc_code_handover AS VARCHAR) AS value FROM rentals WHERE brnc_code_handover IS NOT NULL
UNION ALL SELECT DISTINCT 'CLASS', vhgr_crs FROM rentals WHERE vhgr_crs IS NOT NULL
UNION ALL SELECT DISTINCT 'CHANNEL', rntl_scd_level1 FROM rentals WHERE rntl_scd_level1 IS NOT NULL
UNION ALL SELECT 'MIN_DATE', strftime(min(CAST(rntl_handover_date AS DATE)), '%Y-%m-%d') FROM rentals
UNION ALL SELECT 'MAX_DATE', strftime(max(CAST(rntl_handover_date AS DATE)), '%Y-%m-%d') FROM rentals
UNION ALL SELECT 'MIN_YEAR', CAST(year(min(rntl_handover_date)) AS VARCHAR) FROM rentals
UNION ALL SELECT 'MAX_YEAR', CAST(year(max(rntl_handover_date)) AS VARCHAR) FROM rentals
