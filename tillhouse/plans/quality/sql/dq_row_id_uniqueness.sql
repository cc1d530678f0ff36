WITH copies AS (
    SELECT staged, row_number() OVER (PARTITION BY staged, row_id) AS copy_number
    FROM (SELECT true AS staged, row_id FROM stg_orders UNION ALL SELECT false, row_id FROM fact_sales)
)
SELECT count(*) FILTER (staged) AS stg_duplicate_row_id_count,
       count(*) FILTER (NOT staged) AS fact_duplicate_row_id_count
FROM copies
WHERE copy_number > 1
