WITH bands AS (
    SELECT category, sub_category, {{discount_band}} AS band, count(*) AS lines, count(*) FILTER (profit < 0) AS losses,
           sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT category, sub_category, sum(lines)::BIGINT AS line_items, sum(losses)::BIGINT AS loss_lines,
       max(margin) FILTER (band = '0%') AS margin_0,
       max(margin) FILTER (band = '0–10%') AS margin_10,
       max(margin) FILTER (band = '10–20%') AS margin_20,
       max(margin) FILTER (band = '20–30%') AS margin_30,
       max(margin) FILTER (band = '30%+') AS margin_over_30
FROM (SELECT *, {{profit_margin}} AS margin FROM bands)
GROUP BY category, sub_category
