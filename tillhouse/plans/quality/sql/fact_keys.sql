-- Each of the four keys of every fact, and whether its dimension holds it.
SELECT 'customer' AS dimension, customer_key AS key, sales_key, sales, profit,
       customer_key IN (SELECT customer_key FROM dim_customer) AS known
FROM fact_sales
UNION ALL
SELECT 'product' AS dimension, product_key AS key, sales_key, sales, profit,
       product_key IN (SELECT product_key FROM dim_product) AS known
FROM fact_sales
UNION ALL
SELECT 'geo' AS dimension, geo_key AS key, sales_key, sales, profit,
       geo_key IN (SELECT geo_key FROM dim_geo) AS known
FROM fact_sales
UNION ALL
SELECT 'ship_mode' AS dimension, ship_mode_key AS key, sales_key, sales, profit,
       ship_mode_key IN (SELECT ship_mode_key FROM dim_ship_mode) AS known
FROM fact_sales
