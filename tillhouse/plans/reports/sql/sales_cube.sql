WITH cells AS (
    SELECT grouping(order_year, region, category, segment)::INTEGER AS rolled_up, order_year, region, category, segment,
           count(*) AS line_items, count(DISTINCT order_id) AS order_count,
           sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
    FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM {{flat_sales}})
    GROUP BY CUBE (order_year, region, category, segment)
)
SELECT *, {{profit_margin}} AS profit_margin FROM cells WHERE line_items > 0
