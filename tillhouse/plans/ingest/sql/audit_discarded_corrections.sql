WITH cleaned AS (
    SELECT line_no, source_file, field,
           CASE WHEN field IN ('order_date', 'ship_date') THEN day::VARCHAR
                WHEN field IN ('sales', 'discount', 'profit')
                     THEN CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN (number::DOUBLE + 0.0)::VARCHAR END
                WHEN field IN ('row_id', 'quantity')
                     THEN CASE WHEN verdict <> 'fractional' THEN try_cast(number AS BIGINT)::VARCHAR END
                ELSE text END AS value
    FROM {{raw_values}}
), records AS (
    SELECT line_no, source_file, value::BIGINT AS row_id, min(line_no) OVER (PARTITION BY value) AS first_line_no
    FROM cleaned
    WHERE field = 'row_id' AND value IS NOT NULL
), fields AS (
    SELECT column_name AS field, row_number() OVER () AS place FROM (DESCRIBE raw_order_lines)
)
SELECT r.line_no, r.source_file, r.row_id, r.first_line_no, list(fields.field ORDER BY place) AS changed_fields
FROM records r
JOIN cleaned sent ON sent.line_no = r.line_no
JOIN cleaned original ON original.line_no = r.first_line_no AND original.field = sent.field
JOIN fields ON fields.field = sent.field
WHERE sent.value IS DISTINCT FROM original.value
GROUP BY ALL
