SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS line_items,
       min(order_date) AS first_date, max(order_date) AS last_date, sum(sales)::DECIMAL(22, 2) AS total_sales
FROM fact_sales
GROUP BY ALL
