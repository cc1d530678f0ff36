WITH survivors AS (
    SELECT * FROM {{flat_sales}} QUALIFY sales_key = min(sales_key) OVER (PARTITION BY row_id)
), incoming AS (
    SELECT line.*, sales_key, line.country || line.state || line.city || line.region IS NOT NULL AS located
    FROM stg_orders line LEFT JOIN survivors USING (row_id)
)
SELECT sales_key, row_id, order_id, order_date, ship_date, customer_id, product_id, ship_mode, city, region,
       sales, quantity, discount, profit, 'kept' AS action
FROM survivors ANTI JOIN stg_orders USING (row_id)
UNION ALL
SELECT coalesce(sales_key, (SELECT greatest(max(sales_key), 0) FROM fact_sales)
                           + row_number() OVER (PARTITION BY sales_key ORDER BY row_id)),
       row_id, order_id, order_date, ship_date, customer_id, product_id, ship_mode,
       CASE WHEN located THEN city END, CASE WHEN located THEN region END,
       sales, quantity, discount, profit, CASE WHEN sales_key IS NULL THEN 'inserted' ELSE 'replaced' END
FROM incoming
