SELECT count(*) FILTER (order_date > ship_date) AS ship_before_order_rows
FROM fact_sales
