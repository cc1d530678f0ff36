-- Every raw record with its cleaned fields (measures as number text) and the reason, if any, not to stage it.
WITH records AS (
    SELECT line_no, source_file,
           max(CASE WHEN field = 'row_id' AND verdict = 'valid' THEN number END)::BIGINT AS row_id,
           max(text) FILTER (field = 'order_id') AS order_id,
           max(day) FILTER (field = 'order_date') AS order_date,
           max(day) FILTER (field = 'ship_date') AS ship_date,
           max(text) FILTER (field = 'ship_mode') AS ship_mode,
           max(text) FILTER (field = 'customer_id') AS customer_id,
           max(text) FILTER (field = 'customer_name') AS customer_name,
           max(text) FILTER (field = 'segment') AS segment,
           max(text) FILTER (field = 'country') AS country,
           max(text) FILTER (field = 'city') AS city,
           max(text) FILTER (field = 'state') AS state,
           max(text) FILTER (field = 'postal_code') AS postal_code,
           max(text) FILTER (field = 'region') AS region,
           max(text) FILTER (field = 'product_id') AS product_id,
           max(text) FILTER (field = 'category') AS category,
           max(text) FILTER (field = 'sub_category') AS sub_category,
           max(text) FILTER (field = 'product_name') AS product_name,
           max(number) FILTER (field = 'sales') AS sales,
           max(number) FILTER (field = 'quantity') AS quantity,
           max(number) FILTER (field = 'discount') AS discount,
           max(number) FILTER (field = 'profit') AS profit,
           max(raw) FILTER (field = 'row_id') AS raw_row_id,
           bool_or(verdict = 'fractional') AS fractional,
           bool_or(verdict = 'overflowing') AS overflowing
    FROM {{raw_values}}
    GROUP BY line_no, source_file
)
SELECT *,
       CASE WHEN row_id IS NULL THEN 'bad_row_id'
            WHEN line_no > min(line_no) OVER (PARTITION BY row_id) THEN 'duplicate'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN order_date IS NULL THEN 'missing_order_date'
            WHEN fractional THEN 'fractional_quantity'
            WHEN overflowing THEN 'overflow' END AS reason
FROM records
