WITH records AS (
    SELECT *, coalesce(reason, '') NOT IN ('bad_row_id', 'duplicate') AS kept FROM {{judged_records}}
)
SELECT source_file,
       count(*) AS raw_rows,
       count(*) FILTER (reason = 'bad_row_id') AS non_data_rows,
       count(row_id) AS rows_after_filter,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (kept AND order_id IS NULL) AS null_order_id,
       count(*) FILTER (kept AND order_date IS NULL) AS null_order_date,
       count(*) FILTER (kept AND customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (kept AND product_id IS NULL) AS null_product_id
FROM records
GROUP BY source_file
