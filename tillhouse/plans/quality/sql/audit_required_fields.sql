WITH filled AS (
    SELECT 'stg_orders' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM (SELECT row_id, order_id, order_date, loaded_at FROM stg_orders)
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM (SELECT customer_key, created_at FROM dim_customer)
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM (SELECT product_key, created_at FROM dim_product)
    UNION ALL BY NAME
    SELECT 'dim_geo' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM (SELECT geo_key, created_at FROM dim_geo)
    UNION ALL BY NAME
    SELECT 'dim_ship_mode' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM (SELECT ship_mode_key, created_at FROM dim_ship_mode)
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM (SELECT sales_key, row_id, order_id, order_date, loaded_at FROM fact_sales)
)
SELECT table_name, column_name, table_rows, table_rows - filled_rows AS null_rows
FROM filled UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, table_rows))))
