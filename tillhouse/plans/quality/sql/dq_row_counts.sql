SELECT count(*) FILTER (staged) AS stg_rows, count(*) FILTER (NOT staged) AS fact_rows
FROM (SELECT true AS staged FROM stg_orders UNION ALL SELECT false FROM fact_sales)
