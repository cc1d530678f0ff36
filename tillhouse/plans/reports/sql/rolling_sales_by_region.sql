WITH lines AS (
    SELECT region, order_date AS day, sales_key, sales
    FROM fact_sales JOIN dim_geo USING (geo_key)
    WHERE region IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT region, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM lines GROUP BY region
), days AS (
    SELECT region, day, count(sales_key) AS line_items, coalesce(sum(sales), 0)::DECIMAL(22, 2) AS day_sales
    FROM calendar LEFT JOIN lines USING (region, day)
    GROUP BY region, day
)
SELECT *,
       (sum(day_sales) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(22, 2) AS sales_7d,
       (sum(day_sales) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(22, 2) AS sales_28d
FROM days
WINDOW by_day AS (PARTITION BY region ORDER BY day)
