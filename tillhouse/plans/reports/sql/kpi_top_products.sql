SELECT label AS product_name, total_profit, total_sales
FROM {{publish_kpi_report}}
WHERE report = 'top_products'
ORDER BY total_profit DESC NULLS FIRST, label NULLS LAST
