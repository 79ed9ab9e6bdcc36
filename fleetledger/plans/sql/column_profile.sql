-- Profile of every rentals column: nulls, exact distinct values and range of numeric and temporal columns.
WITH types AS (
    SELECT column_name, lower(column_type) AS t FROM (DESCRIBE rentals)
), nn AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM rentals) ON COLUMNS(*) INTO NAME column_name VALUE non_null
), dc AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM rentals) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
), lo AS (
    UNPIVOT (SELECT CAST(min(COLUMNS(*)) AS VARCHAR) FROM rentals) ON COLUMNS(*) INTO NAME column_name VALUE v
), hi AS (
    UNPIVOT (SELECT CAST(max(COLUMNS(*)) AS VARCHAR) FROM rentals) ON COLUMNS(*) INTO NAME column_name VALUE v
), n AS (SELECT count(*) AS rows FROM rentals)
SELECT t.column_name,
       CASE WHEN t.t = 'varchar' THEN 'string' WHEN t.t = 'timestamp' THEN 'timestamp_ntz'
            WHEN t.t = 'timestamp with time zone' THEN 'timestamp' WHEN t.t = 'integer' THEN 'int' ELSE t.t END AS data_type,
       n.rows - nn.non_null AS null_count,
       CASE WHEN n.rows = 0 THEN 0.0 ELSE round(100.0 * (n.rows - nn.non_null) / n.rows, 2) END AS null_pct,
       dc.distinct_count,
       CASE WHEN t.t <> 'varchar' AND t.t <> 'boolean' THEN lo.v END AS min_value,
       CASE WHEN t.t <> 'varchar' AND t.t <> 'boolean' THEN hi.v END AS max_value
FROM types t, n
JOIN nn ON nn.column_name = t.column_name JOIN dc ON dc.column_name = t.column_name
LEFT JOIN lo ON lo.column_name = t.column_name LEFT JOIN hi ON hi.column_name = t.column_name
WHERE t.column_name NOT LIKE '\_%' ESCAPE '\'
