SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, buyer.customer_name, buyer.segment,
       place.country, place.city, place.state, place.postal_code, place.region,
       product_id, article.category, article.sub_category, article.product_name, sales, quantity, discount, profit,
       sales_key, customer_key, product_key, geo_key, ship_mode_key
FROM (SELECT *, row_number() OVER () AS sales_key FROM stg_orders) line
LEFT JOIN {{build_dim_customer}} buyer USING (customer_id)
LEFT JOIN {{build_dim_product}} article USING (product_id)
LEFT JOIN {{build_dim_ship_mode}} delivery USING (ship_mode)
LEFT JOIN {{build_dim_geo}} place
       ON place.country = line.country AND place.state = line.state AND place.city = line.city
      AND place.region = line.region AND place.postal_code IS NOT DISTINCT FROM nullif(line.postal_code, '')
