-- Every field of every raw record as a row of its own: its cleaned text, and the date or number it spells.
WITH trimmed AS (
    SELECT line_no, source_file, field, raw,
           regexp_replace(raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM (SELECT * EXCLUDE (received_at) FROM raw_order_lines)
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, source_file))))
), cleaned AS (
    SELECT * REPLACE (CASE WHEN text NOT IN ('', 'nan', 'None') THEN text END AS text),
           CASE WHEN field IN ('sales', 'discount', 'profit') THEN replace(text, ',', '')
                WHEN field IN ('row_id', 'quantity') THEN text END AS digits
    FROM trimmed
), parsed AS (
    SELECT * EXCLUDE (digits),
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN digits END AS number,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND text NOT LIKE '%/0000' AND field LIKE '%date'
                THEN try_strptime(text, '%m/%d/%Y')::DATE END AS day
    FROM cleaned
)
SELECT *,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN field NOT IN ('row_id', 'order_date', 'ship_date', 'sales', 'quantity', 'discount', 'profit')
                 THEN 'text'
            WHEN number IS NULL AND day IS NULL THEN 'unreadable'
            WHEN field IN ('row_id', 'quantity') AND try_cast(number AS DECIMAL(38, 15)) % 1 <> 0 THEN 'fractional'
            WHEN field = 'row_id' AND try_cast(number AS BIGINT) IS NULL
              OR field = 'quantity' AND try_cast(number AS INTEGER) IS NULL
              OR field = 'discount' AND try_cast(number AS DECIMAL(6, 4)) IS NULL
              OR field IN ('sales', 'profit') AND try_cast(number AS DECIMAL(12, 2)) IS NULL THEN 'overflowing'
            ELSE 'valid' END AS verdict
FROM parsed
