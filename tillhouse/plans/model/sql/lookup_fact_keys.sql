SELECT row_id, order_id, order_date, ship_date,
       (SELECT customer_key FROM dim_customer WHERE customer_id = line.customer_id) AS customer_key,
       (SELECT product_key FROM dim_product WHERE product_id = line.product_id) AS product_key,
       (SELECT min(geo_key) FROM dim_geo
        WHERE country = line.country AND state = line.state AND city = line.city AND region = line.region
          AND nullif(postal_code, '') IS NOT DISTINCT FROM nullif(line.postal_code, '')) AS geo_key,
       (SELECT ship_mode_key FROM dim_ship_mode WHERE ship_mode = line.ship_mode) AS ship_mode_key,
       sales, quantity, discount, profit
FROM stg_orders line
