SELECT * FROM (
    SELECT 'fact_row_id' AS rule, row_id::VARCHAR AS key_value, count(*) AS occurrences FROM fact_sales GROUP BY row_id
    UNION ALL
    SELECT 'customer_id', customer_id, variants FROM {{build_dim_customer}}
    UNION ALL
    SELECT 'geo_place', min(geo_key)::VARCHAR, count(*)
    FROM dim_geo
    GROUP BY country, state, city, nullif(postal_code, ''), region
)
WHERE occurrences > 1
