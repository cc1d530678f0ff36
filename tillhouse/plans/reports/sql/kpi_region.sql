SELECT label AS region, total_sales, total_profit
FROM {{publish_kpi_report}}
WHERE report = 'region'
ORDER BY total_profit DESC NULLS FIRST, label NULLS LAST
