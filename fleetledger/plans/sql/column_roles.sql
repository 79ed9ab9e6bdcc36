-- Key, categorical and watermark candidates of the reservations columns.
WITH types AS (
    SELECT column_name, lower(column_type) AS t FROM (DESCRIBE reservations)
), nn AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM reservations) ON COLUMNS(*) INTO NAME column_name VALUE non_null
), dc AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM reservations) ON COLUMNS(*) INTO NAME column_name VALUE d
), n AS (SELECT count(*) AS rows FROM reservations)
SELECT t.column_name,
       n.rows > 0 AND nn.non_null = n.rows AND dc.d = n.rows AS is_key,
       dc.d > 1 AND dc.d <= 20 AND n.rows > 5 * dc.d AS is_categorical,
       (t.t LIKE 'timestamp%' OR t.t = 'date') AND dc.d > n.rows / 2
         AND (lower(t.column_name) LIKE '%\_datm%' ESCAPE '\' OR lower(t.column_name) LIKE '%\_date%' ESCAPE '\'
              OR lower(t.column_name) LIKE '%upd%' OR lower(t.column_name) LIKE '%modified%'
              OR lower(t.column_name) LIKE '%changed%') AS is_watermark
FROM types t, n JOIN nn ON nn.column_name = t.column_name JOIN dc ON dc.column_name = t.column_name
