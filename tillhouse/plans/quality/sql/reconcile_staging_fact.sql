WITH earliest AS (
    SELECT *, count(*) OVER same_line AS copies
    FROM fact_sales
    WINDOW same_line AS (PARTITION BY row_id)
    QUALIFY sales_key = min(sales_key) OVER same_line
), compared AS (
    SELECT row_id, copies, list_filter([
               CASE WHEN s.order_id IS DISTINCT FROM f.order_id THEN 'order_id' END,
               CASE WHEN s.order_date IS DISTINCT FROM f.order_date THEN 'order_date' END,
               CASE WHEN s.ship_date IS DISTINCT FROM f.ship_date THEN 'ship_date' END,
               CASE WHEN s.sales IS DISTINCT FROM f.sales THEN 'sales' END,
               CASE WHEN s.quantity IS DISTINCT FROM f.quantity THEN 'quantity' END,
               CASE WHEN s.discount IS DISTINCT FROM f.discount THEN 'discount' END,
               CASE WHEN s.profit IS DISTINCT FROM f.profit THEN 'profit' END
           ], lambda name: name IS NOT NULL) AS changed
    FROM stg_orders s JOIN earliest f USING (row_id)
)
SELECT row_id, CASE WHEN len(changed) > 0 THEN 'changed' ELSE 'repeated' END AS status,
       copies AS fact_rows, changed AS changed_columns
FROM compared
WHERE len(changed) > 0 OR copies > 1
UNION ALL
SELECT row_id, 'staging_only', 0, [] FROM stg_orders ANTI JOIN earliest USING (row_id)
UNION ALL
SELECT row_id, 'fact_only', copies, [] FROM earliest ANTI JOIN stg_orders USING (row_id)
