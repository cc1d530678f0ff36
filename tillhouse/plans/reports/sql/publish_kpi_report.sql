WITH labelled (report, label, sublabel, sales, profit) AS (
    SELECT 'month', strftime(order_date, '%Y-%m'), NULL, sales, profit FROM fact_sales
    UNION ALL
    SELECT 'discount', {{discount_band}}, NULL, sales, profit FROM fact_sales
    UNION ALL
    SELECT 'region', region, NULL, sales, profit FROM fact_sales JOIN dim_geo USING (geo_key)
    UNION ALL
    SELECT 'ship_mode', ship_mode, NULL, sales, profit FROM fact_sales JOIN dim_ship_mode USING (ship_mode_key)
    UNION ALL
    SELECT 'category', category, sub_category, sales, profit FROM fact_sales JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'top_products', product_name, NULL, sales, profit FROM fact_sales JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'top_customers', customer_name, segment, sales, profit
    FROM fact_sales JOIN dim_customer USING (customer_key)
)
SELECT report, label, sublabel, count(*) AS line_items,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM labelled
GROUP BY report, label, sublabel
QUALIFY report NOT LIKE 'top%' OR row_number() OVER (
    PARTITION BY report ORDER BY total_profit DESC NULLS FIRST, label NULLS LAST, sublabel NULLS LAST
) <= 10
