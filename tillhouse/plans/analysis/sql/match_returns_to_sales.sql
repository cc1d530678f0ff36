SELECT back.sales_key, sold.sales_key AS purchase_key, (back.order_date - sold.order_date)::INTEGER AS days_to_return,
       -back.quantity::BIGINT > sold.quantity AS exceeds_purchase
FROM fact_sales back
LEFT JOIN (SELECT * FROM fact_sales WHERE quantity > 0) sold
       ON sold.customer_key = back.customer_key AND sold.product_key = back.product_key
      AND sold.order_date <= back.order_date
WHERE back.quantity < 0
QUALIFY row_number() OVER (PARTITION BY back.sales_key ORDER BY sold.order_date DESC, sold.sales_key DESC) = 1
