SELECT source_file, field,
       count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       count(*) FILTER (verdict = 'fractional') AS fractional,
       count(*) FILTER (verdict = 'overflowing') AS overflowing,
       count(*) FILTER (verdict = 'valid') AS valid
FROM {{raw_values}}
WHERE field IN ('row_id', 'order_date', 'ship_date', 'sales', 'quantity', 'discount', 'profit')
GROUP BY source_file, field
