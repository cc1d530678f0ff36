SELECT (label || '-01')::DATE AS month, total_sales, total_profit, {{profit_margin}} AS profit_margin
FROM {{publish_kpi_report}}
WHERE report = 'month'
ORDER BY label NULLS LAST
