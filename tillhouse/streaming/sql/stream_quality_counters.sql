SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS fact_rows,
       count(*) FILTER (order_id IS NULL OR order_date IS NULL) AS missing_required_rows,
       count(*) FILTER (list_count([customer_key, product_key, geo_key, ship_mode_key]) < 4) AS missing_key_rows,
       count(*) FILTER (sales < 0 OR quantity < 0) AS negative_rows,
       count(*) FILTER (discount NOT BETWEEN 0 AND 1) AS invalid_discount_rows,
       count(*) FILTER (order_date > ship_date) AS ship_before_order_rows
FROM fact_sales
GROUP BY ALL
