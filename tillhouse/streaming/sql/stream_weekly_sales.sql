WITH windows AS (
    SELECT order_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, sales,
           make_timestamp(epoch_us(loaded_at))::DATE - order_date > 30 AS late
    FROM stg_orders
)
SELECT window_start, count(*) FILTER (NOT late) AS line_items,
       coalesce(sum(sales) FILTER (NOT late), 0)::DECIMAL(22, 2) AS total_sales,
       count(*) FILTER (late) AS late_lines, coalesce(sum(sales) FILTER (late), 0)::DECIMAL(22, 2) AS late_sales
FROM windows
GROUP BY window_start
