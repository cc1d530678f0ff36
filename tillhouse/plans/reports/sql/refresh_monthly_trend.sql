WITH lines AS (
    SELECT order_date, sales, profit, true AS counts, true AS affects FROM stg_orders
    UNION ALL
    SELECT order_date, sales, profit,
           row_id NOT IN (SELECT row_id FROM stg_orders), row_id IN (SELECT row_id FROM stg_orders)
    FROM fact_sales
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) FILTER (counts) AS line_items,
           (sum(sales) FILTER (counts))::DECIMAL(22, 2) AS total_sales,
           (sum(profit) FILTER (counts))::DECIMAL(22, 2) AS total_profit, bool_or(affects) AS refreshed
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (refreshed), {{profit_margin}} AS profit_margin, refreshed
FROM months
WHERE line_items > 0
