SELECT sales_key, row_id, nullif(order_id, '') AS order_id, order_date, ship_date,
       nullif(COLUMNS(* EXCLUDE (sales_key, row_id, order_id, order_date, ship_date,
                                 sales, quantity, discount, profit)), ''),
       sales, quantity, discount, profit
FROM {{flat_sales}}
