SELECT order_id, min(order_date) AS order_date, max(ship_date) AS last_ship_date, count(*) AS line_items,
       count(*) - count(ship_date) AS unshipped_lines,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM fact_sales
WHERE sales_key IN (SELECT min(sales_key) FROM fact_sales GROUP BY row_id) AND order_id IS NOT NULL
GROUP BY order_id
