SELECT region, year(order_date)::INTEGER AS order_year,
       (row_number() OVER (PARTITION BY region, order_year
                           ORDER BY sum(profit) DESC NULLS FIRST, product_name NULLS LAST))::INTEGER AS profit_rank,
       product_name, sum(profit)::DECIMAL(22, 2) AS total_profit, sum(sales)::DECIMAL(22, 2) AS total_sales
FROM fact_sales JOIN dim_geo USING (geo_key) JOIN dim_product USING (product_key)
WHERE order_date IS NOT NULL
GROUP BY region, order_year, product_name
QUALIFY profit_rank <= 10
