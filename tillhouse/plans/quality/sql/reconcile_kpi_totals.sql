SELECT dimension, CASE WHEN key IS NULL THEN 'null_key' WHEN known THEN 'matched' ELSE 'unknown_key' END AS status,
       count(*) AS line_items, sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM {{fact_keys}}
GROUP BY ALL
