SELECT label AS customer_name, sublabel AS segment, total_profit, total_sales
FROM {{publish_kpi_report}}
WHERE report = 'top_customers'
ORDER BY total_profit DESC NULLS FIRST, label NULLS LAST, sublabel NULLS LAST
