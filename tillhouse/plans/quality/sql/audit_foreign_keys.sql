SELECT dimension || '_key' AS key_column, key AS missing_key, count(*) AS fact_rows, min(sales_key) AS first_sales_key
FROM {{fact_keys}}
WHERE key IS NOT NULL AND NOT known
GROUP BY dimension, key
