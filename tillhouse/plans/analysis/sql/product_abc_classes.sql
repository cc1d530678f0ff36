WITH products AS (
    SELECT product_id, sum(sales)::DECIMAL(22, 2) AS total_sales
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY product_id
    HAVING total_sales > 0
), ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(total_sales) OVER by_sales AS so_far,
           sum(total_sales) OVER () AS overall
    FROM products
    WINDOW by_sales AS (ORDER BY total_sales DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - total_sales < overall * 0.8 THEN 'A'
            WHEN so_far - total_sales < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
