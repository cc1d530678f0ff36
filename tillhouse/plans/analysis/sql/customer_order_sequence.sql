WITH orders AS (
    SELECT customer_key, order_id, min(order_date) AS order_date, count(*) AS line_items,
           coalesce(sum(sales), 0)::DECIMAL(22, 2) AS order_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key, order_id
)
SELECT *, row_number() OVER history AS order_number,
       (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
       (sum(order_sales) OVER history)::DECIMAL(22, 2) AS running_sales
FROM orders
WINDOW history AS (PARTITION BY customer_key ORDER BY order_date, order_id)
