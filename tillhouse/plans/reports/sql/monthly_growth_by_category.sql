WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month,
           coalesce(sum(sales), 0)::DECIMAL(22, 2) AS total_sales
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, m.month, m.total_sales,
       max(other.total_sales) FILTER (other.month = m.month - INTERVAL 1 MONTH) AS prior_month_sales,
       max(other.total_sales) FILTER (other.month = m.month - INTERVAL 12 MONTH) AS prior_year_sales,
       CASE WHEN prior_year_sales > 0 THEN (m.total_sales - prior_year_sales)::DOUBLE / prior_year_sales END
           AS year_growth,
       (sum(other.total_sales) FILTER (year(other.month) = year(m.month)))::DECIMAL(22, 2) AS year_to_date_sales
FROM months m JOIN months other ON other.category IS NOT DISTINCT FROM m.category AND other.month <= m.month
GROUP BY m.category, m.month, m.total_sales
