SELECT row_number() OVER (ORDER BY ship_mode) AS ship_mode_key, ship_mode
FROM stg_orders
GROUP BY ship_mode
HAVING ship_mode IS NOT NULL
