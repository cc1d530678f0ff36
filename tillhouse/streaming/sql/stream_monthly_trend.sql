WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS line_items,
           sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
    FROM stg_orders
    GROUP BY ALL
)
SELECT *, {{profit_margin}} AS profit_margin FROM months
