SELECT label AS category, sublabel AS sub_category, total_sales, total_profit
FROM {{publish_kpi_report}}
WHERE report = 'category'
ORDER BY total_profit DESC NULLS FIRST, label NULLS LAST, sublabel NULLS LAST
