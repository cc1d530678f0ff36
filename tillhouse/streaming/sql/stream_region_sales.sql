SELECT region, category, count(*) AS line_items,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM fact_sales JOIN dim_geo USING (geo_key) JOIN dim_product USING (product_key)
GROUP BY region, category
