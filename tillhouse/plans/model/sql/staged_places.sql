SELECT DISTINCT country, state, city, nullif(postal_code, '') AS postal_code, region
FROM stg_orders
