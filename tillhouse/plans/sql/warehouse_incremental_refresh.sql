WITH staged AS {{merge_raw_into_staging}},
survivors AS (
    SELECT * FROM fact_sales QUALIFY sales_key = min(sales_key) OVER (PARTITION BY row_id)
), lines AS (
    SELECT order_date, sales, profit FROM staged
    UNION ALL
    SELECT order_date, sales, profit FROM survivors ANTI JOIN staged USING (row_id)
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
           sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
    FROM lines
    GROUP BY ALL
)
SELECT *, {{profit_margin}} AS profit_margin
FROM months
