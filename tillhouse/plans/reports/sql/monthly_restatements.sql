WITH arrivals AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sales,
           CASE WHEN make_timestamp(epoch_us(loaded_at))::DATE <= last_day(order_date) + 5 THEN 'closed'
                WHEN sales_key = min(sales_key) OVER (PARTITION BY row_id) THEN 'late'
                ELSE 'reloaded' END AS arrival
    FROM fact_sales
)
SELECT month,
       count(*) FILTER (arrival = 'closed') AS closed_lines,
       coalesce(sum(sales) FILTER (arrival = 'closed'), 0)::DECIMAL(22, 2) AS closed_sales,
       count(*) FILTER (arrival = 'late') AS late_lines,
       coalesce(sum(sales) FILTER (arrival = 'late'), 0)::DECIMAL(22, 2) AS late_sales,
       count(*) FILTER (arrival = 'reloaded') AS reloaded_lines,
       coalesce(sum(sales) FILTER (arrival = 'reloaded'), 0)::DECIMAL(22, 2) AS reloaded_sales
FROM arrivals
WHERE month IS NOT NULL
GROUP BY month
