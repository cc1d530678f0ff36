-- Every fact with the attributes that its keys lead to.
SELECT sales_key, row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category, product_name,
       sales, quantity, discount, profit
FROM fact_sales
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_geo USING (geo_key)
LEFT JOIN dim_ship_mode USING (ship_mode_key)
