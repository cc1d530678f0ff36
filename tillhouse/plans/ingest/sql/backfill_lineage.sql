SELECT row_id, coalesce(source_file, 'orders_clean.csv') AS source_file, loaded_at
FROM stg_orders
