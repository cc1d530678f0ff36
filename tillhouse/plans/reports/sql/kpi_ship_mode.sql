SELECT label AS ship_mode, line_items, total_sales, total_profit
FROM {{publish_kpi_report}}
WHERE report = 'ship_mode'
ORDER BY total_profit DESC NULLS FIRST, label
