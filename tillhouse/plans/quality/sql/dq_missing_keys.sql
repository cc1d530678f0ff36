SELECT sum((customer_key IS NULL)::INTEGER)::BIGINT AS null_customer_key,
       sum((product_key IS NULL)::INTEGER)::BIGINT AS null_product_key,
       sum((geo_key IS NULL)::INTEGER)::BIGINT AS null_geo_key,
       sum((ship_mode_key IS NULL)::INTEGER)::BIGINT AS null_ship_mode_key
FROM fact_sales
