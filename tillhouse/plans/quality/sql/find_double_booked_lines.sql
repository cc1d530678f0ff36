SELECT row_id, min(row_id) OVER (PARTITION BY order_id, product_id, quantity, discount, sales) AS first_row_id,
       order_id, product_id, sales
FROM stg_orders
WHERE product_id IS NOT NULL
QUALIFY row_id > first_row_id
