WITH texts AS (
    SELECT line_no, source_file, field, regexp_replace(raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM raw_order_lines UNPIVOT (raw FOR field IN (order_date, ship_date))
), layouts (preference, layout, shape, pattern) AS (
    VALUES (1, 'M/D/Y', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\1-\2'),
           (2, 'D/M/Y', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\2-\1'),
           (3, 'Y-M-D', '(\d{4})-(\d\d?)-(\d\d?)', '\1-\2-\3')
), spellings AS (
    SELECT text, preference, layout, try_cast(regexp_replace(text, shape, pattern) AS DATE) AS day
    FROM (SELECT DISTINCT text FROM texts) JOIN layouts ON regexp_full_match(text, shape)
), readings AS (
    SELECT * FROM texts JOIN spellings USING (text) WHERE day >= DATE '0001-01-01'
), chosen AS (
    SELECT source_file, field, first(layout ORDER BY line_no, preference) AS layout
    FROM readings
    GROUP BY source_file, field
), dates AS (
    SELECT r.line_no, c.field, c.layout, d.day
    FROM raw_order_lines r
    JOIN chosen c USING (source_file)
    LEFT JOIN readings d ON d.line_no = r.line_no AND d.field = c.field AND d.layout = c.layout
)
SELECT line_no, source_file,
       max(day) FILTER (field = 'order_date') AS order_date,
       max(day) FILTER (field = 'ship_date') AS ship_date,
       max(layout) FILTER (field = 'order_date') AS order_date_format,
       max(layout) FILTER (field = 'ship_date') AS ship_date_format
FROM raw_order_lines LEFT JOIN dates USING (line_no)
GROUP BY line_no, source_file
