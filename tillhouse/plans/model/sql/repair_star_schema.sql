WITH judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR order_date IS NULL THEN 'missing_required'
        WHEN sales_key > min(sales_key) FILTER (order_id IS NOT NULL AND order_date IS NOT NULL)
            OVER (PARTITION BY row_id) THEN 'duplicate'
    END AS reason
    FROM fact_sales
), rekeyed AS (
    SELECT * FROM judged
    LEFT JOIN (SELECT customer_key, min(customer_key) OVER (PARTITION BY customer_id) AS customer FROM dim_customer)
        USING (customer_key)
    LEFT JOIN (SELECT product_key, min(product_key) OVER (PARTITION BY product_id) AS product FROM dim_product)
        USING (product_key)
    LEFT JOIN (
        SELECT geo_key, min(geo_key) OVER (PARTITION BY country, state, city, nullif(postal_code, ''), region) AS geo
        FROM dim_geo
    ) USING (geo_key)
    LEFT JOIN (SELECT ship_mode_key, min(ship_mode_key) OVER (PARTITION BY ship_mode) AS shipping FROM dim_ship_mode)
        USING (ship_mode_key)
    WHERE reason IS NULL
)
SELECT sales_key, row_id, customer_key, product_key, geo_key, ship_mode_key, sales, reason AS action
FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT sales_key, row_id, customer, product, geo, shipping, sales,
       if([customer, product, geo, shipping] IS DISTINCT FROM [customer_key, product_key, geo_key, ship_mode_key],
          'rekeyed', 'kept')
FROM rekeyed
