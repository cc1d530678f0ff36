WITH sizes AS (
    SELECT count(*) AS stg_orders, count(*) AS fact_sales,
           count(DISTINCT customer_id) AS dim_customer,
           count(DISTINCT product_id) AS dim_product,
           count(DISTINCT ship_mode) AS dim_ship_mode,
           count(DISTINCT [country, state, city, postal_code, region]) AS dim_geo
    FROM {{stage_raw_orders}}
)
SELECT * FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
