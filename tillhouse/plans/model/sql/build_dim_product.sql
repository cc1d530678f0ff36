SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id,
       max(COLUMNS(['category', 'sub_category', 'product_name']))
FROM stg_orders
GROUP BY product_id
HAVING product_id IS NOT NULL
