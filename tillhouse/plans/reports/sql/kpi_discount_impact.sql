SELECT label AS discount_bucket, line_items, total_sales, total_profit, {{profit_margin}} AS profit_margin
FROM {{publish_kpi_report}}
WHERE report = 'discount'
ORDER BY list_position(['0%', '0–10%', '10–20%', '20–30%', '30%+'], label)
